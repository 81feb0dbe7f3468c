"""Translate storage failures into exceptions that identify the cause and the path."""

from collections.abc import Iterator
from contextlib import contextmanager

from scorebook.errors import MissingPathError, WriteDeniedError, WriteError
from scorebook.jvm import SPARK_ERRORS, class_names, iter_java_causes

# The Java exceptions that HDFS and object stores raise for each type of failure.
ACCESS_DENIED_EXCEPTIONS = {"AccessControlException", "AccessDeniedException"}
NOT_FOUND_EXCEPTIONS = {
    "FileNotFoundException",
    "NoSuchFileException",
    "UnknownStoreException",
}

# The local filesystem reports permission errors as a missing file, with one of these messages.
ACCESS_DENIED_MESSAGES = ("Permission denied", "Read-only file system")


@contextmanager
def writing_to(path: str) -> Iterator[None]:
    """Re-raise Spark errors as `WriteDeniedError`, `MissingPathError` or a generic `WriteError`."""
    try:
        yield
    except SPARK_ERRORS as error:
        causes = list(iter_java_causes(error))
        exception_names = set().union(*map(class_names, causes))
        messages = " ".join(cause.getMessage() or "" for cause in causes)
        reason = (causes[-1].toString() if causes else str(error)).partition("\n")[0]
        if exception_names & ACCESS_DENIED_EXCEPTIONS or any(
            text in messages for text in ACCESS_DENIED_MESSAGES
        ):
            raise WriteDeniedError(f"Not allowed to write {path}: {reason}") from error
        if exception_names & NOT_FOUND_EXCEPTIONS:
            raise MissingPathError(
                f"A path is missing to write {path}: {reason}"
            ) from error
        raise WriteError(f"Cannot write {path}: {reason}") from error
