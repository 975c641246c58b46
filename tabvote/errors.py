"""Exceptions that callers can handle."""


class TabvoteError(Exception):
    """Base class for tabvote errors, which the CLI reports without a stack trace."""


class InvalidInputError(TabvoteError, ValueError):
    """The input cannot be parsed or lacks the data required to fit a step."""


class NotTrainedError(TabvoteError):
    """Scoring was requested before a model was saved."""


class OutputConflictError(TabvoteError):
    """The output directory contains something other than a previous export."""
