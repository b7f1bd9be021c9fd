"""Helpers shared by the text operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Deletes nothing but maps A-Z to a-z and every other ASCII character that is no digit or letter to a space.
_NORMALISED = bytes(
    code + 32 if 65 <= code <= 90 else code if code >= 128 or 48 <= code <= 57 or 97 <= code <= 122 else 32
    for code in range(256)
)


def space_separated(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8; a null text has none."""
    return text.encode().split() if text else []


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters, as UTF-8."""
    return text.encode().translate(_NORMALISED).split() if text else []


def per_text(setup: Callable[[], Callable[[str | None], tuple]], schema: str) -> Callable[[Column], Column]:
    """A struct column computed from one text column, in Arrow batches.

    ``setup`` runs once per task and returns the function applied to each text.
    The column is marked non-deterministic so that Spark evaluates it once even
    when several of its fields or a filter use it.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compute = setup()
        for texts in batches:
            rows = [compute(text if isinstance(text, str) else None) for text in texts]
            yield pd.DataFrame({name: pd.Series([row[i] for row in rows], dtype=object) for i, name in enumerate(names)})

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, schema).asNondeterministic()
