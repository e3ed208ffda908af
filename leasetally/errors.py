"""Input errors that tell the operator what to fix before rerunning a job."""


class InputError(Exception):
    """Base class for input errors that prevent a job from starting."""


class MissingInputError(InputError, FileNotFoundError):
    """Raised when a required table, folder or upstream stage output is not found."""


class InvalidInputError(InputError, ValueError):
    """Raised when a required file is corrupt or has the wrong columns."""
