"""Whole-stage code generation workaround for wide projections."""


def without_codegen(expr: str) -> str:
    """Wrap a SQL expression in a no-op that excludes its projection from whole-stage code generation.

    Spark fuses a stage into one Java method. With dozens of conversions, that method is too large for the JIT
    compiler and runs three times slower than the standalone projection, which Spark splits into small methods.
    A lambda prevents the fusion; this one is only evaluated when the value is already null.
    """
    return f"coalesce({expr}, transform(array(NULL), nothing -> nothing)[0])"
