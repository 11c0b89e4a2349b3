"""Performance wrappers that change how Spark evaluates an expression without changing its value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, exists, explode, lit, when


def evaluate_once(expr: Column) -> Column:
    """Wrap the expression in a single-row generator so it is evaluated only once.

    Spark inlines a column's expression into every filter that references it. Generators cannot be inlined,
    so an expensive parse runs once regardless of how many predicates use its result.
    """
    return explode(array(expr))


def isolate_codegen(expr: Column) -> Column:
    """Exclude the enclosing projection from whole-stage codegen. Use when it has hundreds of operations.

    Whole-stage codegen fuses a stage into one Java method, and the JVM does not JIT-compile methods over
    8,000 bytes. A projection containing a lambda is compiled into small methods instead, and runs about
    three times as fast.
    """
    return when(exists(array(lit(True)), lambda flag: flag), expr)
