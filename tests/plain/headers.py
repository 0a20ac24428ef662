"""Reference implementation of sheet header validation and repair, on lists of strings."""

from dealsync.schema import DISPLAY_NAMES
from tests.plain.cells import clean, strip_accents

DISPLAY_HEADER = list(DISPLAY_NAMES.values())
HEADER_ALIASES = {14: ["sucursal_origen", "sucursal"], 15: ["marca"], 22: ["sucursal"]}


def fold(name):
    normalized = strip_accents(name).lower().replace(" ", "")
    return {"ano": "anio", "sucursalorigen": "sucursal_origen"}.get(
        normalized, normalized
    )


def bad_positions(cells):
    return [
        position
        for position, (cell, name) in enumerate(zip(cells, DISPLAY_HEADER[:24]), 1)
        if fold(cell) not in [fold(name), *HEADER_ALIASES.get(position, [])]
    ]


def repair_header(raw_header):
    """Return the header's repair outcome and the column names to add."""
    cells = [clean(cell) for cell in raw_header]
    if not any(cells):
        return "CREATED", DISPLAY_HEADER
    if bad_positions(cells):
        return "REFUSED", []
    added = [name for name in DISPLAY_HEADER[24:] if name not in cells]
    return "EXTENDED" if added else "KEPT", added
