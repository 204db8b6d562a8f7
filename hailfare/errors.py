"""Exceptions for failures an operator can act on, as opposed to bugs in the code."""


class JobError(Exception):
    """Base class for job failures caused by invalid input or table state."""


class DeliveryError(JobError):
    """Delivered trip files are unreadable, empty or missing required columns."""


class IncompleteReloadError(JobError):
    """A monthly run was interrupted while reloading the fact table, which may be incomplete."""


class TableIntegrityError(JobError):
    """A stored table violates an invariant of the job that writes it."""


class ConvergenceError(JobError):
    """Model fitting did not converge within the maximum number of iterations."""
