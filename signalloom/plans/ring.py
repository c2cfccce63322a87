"""Storage ring signal definitions and dates used by the predefined jobs."""

from __future__ import annotations

from signalloom.sources.archive import Field, Signal

ARCHIVE_START = "2025-03-01 00:00:00"
ARCHIVE_END = "2025-03-29 00:00:00"
SECOND_DAY = "2025-03-02 00:00:00"
WEEK_STARTS = ("2025-03-08 00:00:00", "2025-03-15 00:00:00", "2025-03-22 00:00:00")
LAST_WEEK_START = WEEK_STARTS[-1]

# Machine-wide signals, keyed by their column name in wide tables.
MACHINE_SIGNALS = {
    "run_no": Signal("RUN:NUMBER", "long"),
    "mode_name": Signal("RUN:MODE", "string"),
    "focus": Signal("RING.OPTICS:FOCUS"),
    "charge_a": Signal("RING.DC:CHARGE_A"),
    "charge_b": Signal("RING.DC:CHARGE_B"),
    "charge_c": Signal("RING.DC:CHARGE_C"),
    "amps": Signal("RING.BEND:AMPS"),
    "rate": Signal("RING.DET:RATE"),
    "charges": Signal("RING.SLOT:CHARGES", "vector"),
    "width_x": Signal("RING.SLOT:WIDTH_X", "vector"),
    "width_y": Signal("RING.SLOT:WIDTH_Y", "vector"),
    "shot": Signal("INJ.LINE:SHOT", "scalar", "INJ"),
    "cycle_name": Signal("INJ.TIMING:CYCLE_NAME", "string", "INJ"),
    "cycle_no": Signal("INJ.TIMING:CYCLE_NO", "long", "INJ"),
}

# Fields logged by devices, keyed by their column name in wide tables.
DEVICE_FIELDS = {
    "measured": Field("MEASURED"),
    "drive": Field("DRIVE"),
    "setpoint": Field("SETPOINT"),
    "temperature": Field("TEMP"),
    "pulses": Field("PULSES", "long"),
    "status": Field("STATUS", "string"),
    "profile": Field("PROFILE", "vector"),
    "positions": Field("POSITIONS", "vector"),
    "waveform": Field("WAVEFORM", "vector"),
}

N_SLOTS = 48
PROFILE_POINTS = 32


def machine_layout(*columns: str) -> dict[str, Signal]:
    """Return the wide-table layout for the given machine-wide signals."""
    return {column: MACHINE_SIGNALS[column] for column in columns}


def device_layout(*columns: str) -> dict[str, Field]:
    """Return the wide-table layout for the given fields of every device."""
    return {column: DEVICE_FIELDS[column] for column in columns}


MACHINE_STATES = machine_layout("run_no", "mode_name", "focus")
BEAM_SIGNALS = machine_layout("charge_a", "charge_b", "amps", "rate")
