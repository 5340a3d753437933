"""Base exception for errors caused by the data or the request, as opposed to bugs in the code."""


class MartsmithError(Exception):
    """Raised when a job cannot proceed. The message gives the reason."""
