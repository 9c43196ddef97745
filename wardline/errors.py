"""User-facing exceptions for problems an operator can fix, as opposed to bugs in the code."""


class WardlineError(Exception):
    """Base class for errors that the CLI reports without a traceback."""


class MissingInputError(WardlineError, FileNotFoundError):
    """A table, export or model was not found at the given path."""


class MissingColumnsError(WardlineError, ValueError):
    """An input is missing required columns."""

    def __init__(self, description: str, missing: list[str]):
        super().__init__(f"{description} lacks required columns: {', '.join(missing)}")
        self.missing = missing


class MalformedInputError(WardlineError, ValueError):
    """A file cannot be parsed without dropping or misaligning values."""


class OutputError(WardlineError, ValueError):
    """Writing to the given location would destroy or hide data."""


class UnknownNameError(WardlineError, ValueError):
    """The requested metric, table or query does not exist."""

    def __init__(self, kind: str, name: str, valid_names: list[str]):
        super().__init__(
            f"Unknown {kind} {name!r}; choose from {', '.join(valid_names)}"
        )


class SettingError(WardlineError, ValueError):
    """A session setting is missing or invalid."""


class TrainingError(WardlineError, ValueError):
    """A model cannot be trained on the given data."""


class NoTrainingDataError(TrainingError):
    """There are no labelled rows to train on."""
