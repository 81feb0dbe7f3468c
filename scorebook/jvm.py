"""Helpers for inspecting the Java exceptions behind a failed Spark call."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (Py4JJavaError, PySparkException)


def iter_java_causes(error: Exception) -> Iterator[JavaObject]:
    """Yield the Java exception underlying `error` and its cause chain, outermost first."""
    py4j_error = error if isinstance(error, Py4JJavaError) else error.__context__
    cause = py4j_error.java_exception if isinstance(py4j_error, Py4JJavaError) else None
    while cause is not None:
        yield cause
        cause = cause.getCause()


def class_names(instance: JavaObject) -> set[str]:
    """Return the simple names of a Java object's class and all its superclasses."""
    names = set()
    java_class = instance.getClass()
    while java_class is not None:
        names.add(java_class.getSimpleName())
        java_class = java_class.getSuperclass()
    return names
