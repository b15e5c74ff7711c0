"""Exception types and error message formatting for jobs."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions that Spark raises when query planning or task execution fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class JobFailed(RuntimeError):
    """Raised when a job cannot complete or one of its checks fails."""


def reason(error: Exception) -> str:
    """Return the first line of an error message, without the stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
