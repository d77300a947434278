"""Test helpers for inspecting the input row counts and shuffle keys of expensive operations."""

import re


def spy_on_row_counts(monkeypatch, module, func_name: str) -> list[int]:
    """Patch a module's function and return a list that records the row count of its first argument on each call."""
    original_func = getattr(module, func_name)
    row_counts = []

    def spy(df, *args):
        row_counts.append(df.count())
        return original_func(df, *args)

    monkeypatch.setattr(module, func_name, spy)
    return row_counts


def collect_shuffle_keys(df, capsys) -> list[str]:
    """Execute the DataFrame and return the first partitioning column of each shuffle in its final plan."""
    df.collect()
    df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    return re.findall(r"- Exchange \w+partitioning\(([^#]+)#", plan)
