"""Exceptions raised by splicemill jobs."""

# Marker text in the task failure message that jobs re-raise as a ``MalformedLinesError``.
INVALID_LINE = "Invalid junction line"


class SpliceMillError(Exception):
    """Base class for all library-specific errors."""


class MissingInputError(SpliceMillError):
    """A required file, folder or stored table does not exist."""


class UnlistedSamplesError(SpliceMillError):
    """The input has junctions for samples that are missing from the sample sheet."""


class MalformedLinesError(SpliceMillError):
    """A junction file contains lines that are not valid records."""


class EmptyAnnotationError(SpliceMillError):
    """An annotation contains no GFF3 records."""


class NotConvergedError(SpliceMillError):
    """An iterative method reached its iteration limit before meeting the requested tolerance."""
