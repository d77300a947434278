"""Clean the raw export into typed, standardised tables, with an audit trail of rejected rows."""
