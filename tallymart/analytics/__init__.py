"""Reports on revenue, products, customers and logistics, built on the clean tables and the marts."""
