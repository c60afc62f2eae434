"""Helpers for wide, manually maintained tables: column name quoting and code generation for large expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def quote(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def exclude_from_codegen(exprs: Iterable[Column]) -> list[Column]:
    """Return equivalent expressions that are excluded from whole-stage code generation.

    Whole-stage codegen inlines dozens of expressions into one method that is too large to JIT-compile
    and runs several times slower. Wrapping the first expression in an identity lambda makes Spark
    generate the projection separately, split into small methods.
    """
    return [
        expr if i else transform(array(expr), lambda x: x)[0]
        for i, expr in enumerate(exprs)
    ]
