"""Validate output mode and sink compatibility before anything is started or written."""

OUTPUT_MODES = ("append", "update", "complete")

_APPEND_ONLY = (
    ("append",),
    "plain files can only be added to; merge into a keyed table or refresh an export folder",
)

# Maps each sink type to its supported output modes and the reason other modes are rejected.
SUPPORTED_MODES_BY_SINK = {
    "csv": _APPEND_ONLY,
    "json": _APPEND_ONLY,
    "parquet": _APPEND_ONLY,
    "rewritten": (
        ("complete",),
        "it would lose every row that the batch doesn't change",
    ),
    "merged": (OUTPUT_MODES, ""),
}


class OutputModeError(ValueError):
    """Raised when the output mode is incompatible with the stream or its sink."""


def check_output_mode(mode: str, output: str, *, aggregated: bool) -> None:
    """Validate the output mode for a sink. Set ``aggregated`` for a streaming aggregation."""
    if mode not in OUTPUT_MODES:
        raise OutputModeError(
            f"unknown output mode {mode!r}; choose from {OUTPUT_MODES}"
        )
    if output not in SUPPORTED_MODES_BY_SINK:
        raise OutputModeError(
            f"unknown output {output!r}; choose from {tuple(SUPPORTED_MODES_BY_SINK)}"
        )
    supported_modes, reason = SUPPORTED_MODES_BY_SINK[output]
    if mode not in supported_modes:
        raise OutputModeError(f"a {output} output can't take {mode} mode: {reason}")
    if aggregated and mode == "append":
        raise OutputModeError(
            "running totals are never final, so append mode has nothing to emit"
        )
    if not aggregated and mode == "complete":
        raise OutputModeError(
            "complete mode needs an aggregate; Spark doesn't keep plain rows"
        )
