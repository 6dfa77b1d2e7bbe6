"""Exceptions raised by jobs for expected failure conditions."""


class JobError(ValueError):
    """Base class for job errors that the user can fix."""


class InputError(JobError):
    """The input has a missing column, a column of the wrong type, or no valid rows."""


class ModelError(JobError):
    """A model is missing, corrupt or has the wrong dimension."""


class SettingsError(JobError):
    """A setting is out of range or conflicts with another setting."""


class StateError(JobError):
    """Checkpointed state belongs to a different run and cannot be resumed."""


class TrainingError(JobError):
    """Training did not converge to within the caller's maximum optimality gap."""
