"""Exceptions raised for invalid job input or warehouse state."""


class StormledgerError(Exception):
    """Base class for this library's exceptions."""


class StudyError(StormledgerError):
    """The study config has unknown, malformed or conflicting settings."""


class LayoutError(StormledgerError):
    """An input file is missing columns that its reader requires."""


class ConstraintError(StormledgerError):
    """A stored table violates a uniqueness or foreign key constraint."""


class WarehouseError(StormledgerError):
    """A folder is not a warehouse, or not in the state that the job needs."""
