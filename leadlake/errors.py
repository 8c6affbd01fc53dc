"""Exceptions for data-related job failures."""

from __future__ import annotations


class JobError(RuntimeError):
    """Raised when a job's input or output is invalid."""


class AuditError(JobError):
    """Raised when rows or files contain data that would break a database load."""


class StepError(JobError):
    """Raised when a named step of a multi-step job fails. Subsequent steps do not run."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step '{step}' failed: {cause}")
        self.step = step
