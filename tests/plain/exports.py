"""Reference implementation of legacy export parsing and normalization, one file at a time."""

import csv
import io
import re
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, cached_property

from dealsync.schema import LEGACY_COLUMNS, STAGING_NUMERIC_TYPES
from tests.plain.cells import extract_digits, legacy_clean

csv.field_size_limit(1 << 30)

HEADER_TO_COLUMN = {name: name for name in LEGACY_COLUMNS}
HEADER_TO_COLUMN.update(
    ano="anio", precio="precioventa", codigo="codigounidad", modelo="marcamodelo"
)
STAGES = (
    "asignado autorizado facturada turnoentrega ingresado patentado entregado".split()
)


@cache
def token(cell):
    decomposed = unicodedata.normalize("NFKD", re.sub(r"\.[0-9]+\Z", "", cell).lower())
    return "".join(re.findall("[a-z0-9]", decomposed))


@cache
def looks(cell):
    """Return the cell's match result for each content pattern, in profile column order."""
    without_spaces = cell.replace(" ", "")
    return {
        "prereserva": re.fullmatch("[0-9.-]{5,20}", cell),
        "short": re.fullmatch("[0-9]{1,4}", cell),
        "code": re.fullmatch("[0-9.-]{1,15}", cell),
        "money": re.fullmatch("[0-9.,]+", cell) and extract_digits(cell) != cell,
        "date": re.fullmatch("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", cell),
        "cuit": re.fullmatch("[0-9]{2}-?[0-9]{8}-?[0-9]", without_spaces),
        "vin": re.fullmatch("[A-Za-z0-9]{10,20}", without_spaces),
        "plate": re.fullmatch("[A-Za-z0-9]{6,8}", without_spaces),
        "email": 0 <= cell.rfind("@") < cell.rfind("."),
        "phone": len(extract_digits(cell)) in range(8, 19),
        "status": token(cell) in STAGES,
        "label": len(cell) <= 40 and re.search("[A-Za-z]", cell),
        "text": len(cell) >= 2,
    }


def content_scores(profile):
    scores = dict.fromkeys(LEGACY_COLUMNS, 0.8 * profile["text"] + 0.4)
    scores |= {
        name: 1.1 * profile["date"] + 0.1 for name in LEGACY_COLUMNS if "fecha" in name
    }
    scores |= dict.fromkeys(
        ["sucursal", "origen", "codigounidad", "anio"], profile["code"] + 0.2
    )
    return scores | {
        "prereserva": 1.1 * profile["prereserva"] + 0.2,
        "rubro": 1.1 * profile["short"] + 0.2,
        "precioventa": profile["money"] + 0.2,
        "cuitcliente": 1.1 * profile["cuit"] + 0.1,
        "email": 1.2 * profile["email"] + 0.1,
        "telefono": profile["phone"] + 0.1,
        "estadoavance": 1.3 * profile["status"] + 0.2,
        "estado": 0.8 * profile["label"] + 0.2,
        "vin": 1.2 * profile["vin"] + 0.1,
        "patente": 1.2 * profile["plate"] + 0.1,
    }


@dataclass
class SourceColumn:
    number: int
    name: str
    sample: list[str]

    @property
    def named(self):
        return HEADER_TO_COLUMN.get(token(self.name))

    @cached_property
    def shares(self):
        size = len(self.sample) or 1
        return {
            k: sum(bool(looks(cell)[k]) for cell in self.sample) / size
            for k in looks("")
        }

    @cached_property
    def scores(self):
        """Map each legacy column to (content score, content score plus header score)."""
        result = {}
        for target, score in content_scores(self.shares).items():
            content_score = score if self.sample else 0.0
            header_score = {None: 0.0, target: 1.8}.get(self.named, -0.4)
            result[target] = round(content_score, 9), round(
                content_score + header_score, 9
            )
        return result


class Export:
    """A single export file, built from a mapping of row number to cells."""

    def __init__(self, grid):
        width = max(map(len, grid.values()), default=0)
        self.rows = {
            row_no: [legacy_clean(cell) for cell in grid[row_no]]
            + [""] * (width - len(grid[row_no]))
            for row_no in sorted(grid)
        }
        first_row_nos = list(self.rows)[:60]
        candidates = [
            row_no for row_no in first_row_nos if any(self.rows[row_no])
        ] or first_row_nos[:1]
        self.header_no = max(candidates, key=self.header_score, default=None)
        self.body = {
            row_no: r
            for row_no, r in self.rows.items()
            if row_no > self.header_no and any(r)
        }

    def header_score(self, row_no):
        matches = [
            token(cell) for cell in self.rows[row_no] if token(cell) in HEADER_TO_COLUMN
        ]
        return 4 * len(set(matches)) + len(matches) + 5 * ("prereserva" in matches)

    @cached_property
    def columns(self):
        header = self.rows.get(self.header_no, [])
        base_names = [cell or f"__empty_col_{i}" for i, cell in enumerate(header)]
        return [
            SourceColumn(
                i,
                (
                    f"{name}.{base_names[:i].count(name)}"
                    if name in base_names[:i]
                    else name
                ),
                [row[i] for row in self.body.values() if row[i]][:120],
            )
            for i, name in enumerate(base_names)
        ]

    @cached_property
    def matched(self):
        unassigned, mapping = list(self.columns), {}
        for target in LEGACY_COLUMNS:
            ranking = sorted(
                (-column.scores[target][1], column.number) for column in unassigned
            )
            if ranking and -ranking[0][0] >= 0.65:
                mapping[target] = self.columns[ranking[0][1]]
                unassigned.remove(mapping[target])
        return mapping

    @cached_property
    def triaged(self):
        """Classify each body row as (row_no, 27 values, (n_filled, n_names, n_aligned), verdict)."""
        result = []
        for row_no, row in self.body.items():
            by_target = {
                target: row[column.number] for target, column in self.matched.items()
            }
            values = [by_target.get(target, "") for target in LEGACY_COLUMNS]
            n_filled = sum(map(bool, values))
            n_names = sum(token(value) in LEGACY_COLUMNS for value in values)
            n_aligned = sum(
                token(value) == name for value, name in zip(values, LEGACY_COLUMNS)
            )
            verdict = "accepted" if values[0] else "sin_prereserva_o_fila_vacia"
            if n_aligned * 100 >= max(600, 45 * n_filled) or n_names * 100 >= max(
                800, 55 * n_filled
            ):
                verdict = "encabezado_repetido_en_filas"
            result.append((row_no, values, (n_filled, n_names, n_aligned), verdict))
        return result

    def with_verdict(self, target_verdict):
        return [
            (row_no, values)
            for row_no, values, _, verdict in self.triaged
            if verdict == target_verdict
        ]

    @cached_property
    def warnings(self):
        unmatched = (target for target in LEGACY_COLUMNS if target not in self.matched)
        warnings = [("UNMATCHED", target, None, None, None) for target in unmatched]
        warnings += [
            (
                "DUPLICATE",
                column.named,
                column.name,
                self.matched[column.named].name,
                None,
            )
            for column in self.columns
            if self.matched.get(column.named, column) is not column
        ]
        if n_repeated_headers := len(self.with_verdict("encabezado_repetido_en_filas")):
            warnings.append(("REPEATED_HEADER", None, None, None, n_repeated_headers))
        return warnings


def workbooks(rows):
    grids = defaultdict(dict)
    for row in rows:
        grids[row["file_name"]][row["row_no"]] = row["cells"]
    return {name: Export(grid) for name, grid in grids.items()}


def parse_delimited(content, encodings):
    """Parse a delimited file and return its detected encoding, delimiter and records."""
    for encoding in encodings:
        try:
            text = content.decode(encoding)
        except UnicodeDecodeError:
            continue
        first_line = next(filter(None, re.split("[\r\n]", text)), "")
        delimiter = max(",;\t|", key=first_line.count)
        records = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        return (
            encoding.removesuffix("-sig"),
            delimiter,
            [record for record in records if record],
        )


def parse_export(content):
    return parse_delimited(content, ["utf-8-sig", "cp1252", "latin1"])


def parse_history(content):
    return parse_delimited(
        content, ["utf-8-sig" if content[:3] == b"\xef\xbb\xbf" else "cp1252", "latin1"]
    )


def get_file_timestamp(file):
    if match := re.search("[0-9]{8}_[0-9]{6}", file["file_name"]):
        return "name", extract_digits(match[0])
    return "modified", str(int(file["modified_at"].timestamp())).zfill(14)


def sort_raw_files(files):
    """Return the raw exports sorted by timestamp and name, those with timestamped names first."""
    raw_files = [
        f
        for f in files
        if f["folder"] == "raw" and f["file_name"].endswith((".csv", ".txt"))
    ]
    return sorted(
        raw_files,
        key=lambda f: (
            get_file_timestamp(f)[0] != "name",
            get_file_timestamp(f),
            f["file_name"],
        ),
    )


def parse_raw_exports(files):
    return {
        file["file_name"]: Export(dict(enumerate(parse_export(file["content"])[2])))
        for file in sort_raw_files(files)
    }


def parse_history_rows(files):
    """Yield (file name, row number, 27 values) for each valid row in the history files."""
    history_files = (file for file in files if file["folder"] == "history")
    for file in sorted(history_files, key=lambda file: file["file_name"]):
        header, *records = parse_history(file["content"])[2] or [[]]
        for row_no, record in enumerate(records, 1):
            by_name = dict(reversed(list(zip(header, record + [""] * len(header)))))
            values = [
                legacy_clean(by_name.get(name.capitalize())) for name in LEGACY_COLUMNS
            ]
            if values[0] and len(record) <= len(header):
                yield file["file_name"], row_no, values


def cast_to_staging_types(values):
    """Cast the 27 string values of a legacy row to the staging table's column types."""
    row = {name: value or None for name, value in zip(LEGACY_COLUMNS, values)}
    for name, data_type in STAGING_NUMERIC_TYPES.items():
        number = int(extract_digits(row[name]) or -1)
        row[name] = (
            number if 0 <= number < 2 ** (63 if data_type == "bigint" else 31) else None
        )
    return row
