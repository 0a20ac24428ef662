"""Generator for a small edge-case dataset. All names, contact details and text are synthetic.

Each table is skewed so that one key holds about a third of the rows. IDs are sparse and the row
order is shuffled.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from dealsync.schema import (
    LEGACY_COLUMNS,
    STAGING_NUMERIC_TYPES,
    SYNC_COLUMNS,
    USER_COLUMNS,
    VIEW_COLUMNS,
    DISPLAY_NAMES,
)
from tests.plain.cells import format_for_display

NULL_LIKE_VALUES = [None, "", " ", "\u00a0\t", "NULL", " nan\n", "None", "NaT"]
TEXTS = [
    "Peña",
    "PEÑA",
    "Pen\u0303a",
    "Pena",
    " José  Luis\u2003",
    "\x1fjosé  luis\x85",
    'dice "hola", y\r\nadiós\\',
    "a\rb;c|d\te",
    "nulls",
    "🏠",
    "\ufffd z",
    "x",
]
PRICES = [
    "$ 1.234",
    "1234",
    "1,234.50",
    "1.235,5",
    "-0,4",
    "ARS",
    "1,2,3",
    "870-",
    "9" * 45 + ",5",
]
DATES = [
    "20260210",
    "10/02/2026",
    "2026-02-10",
    "20260230",
    "5/3/2026",
    "00000101",
    "00010101",
]
DEAL_DATES = [
    "20260101",
    "20260230",
    "20260428",
    "20260429",
    "20260430",
    "202602x",
    "20260115 ",
]
CODES = ["00420", "420", "000", "042U", "٠٤٢"]
STAGES = [
    "Asignado",
    "Autorizado",
    "Facturada",
    "Turno Entrega",
    "Entregada",
    " asignado",
    "nat",
]
VALUES_BY_COLUMN = {
    "precioventa": PRICES,
    "anio": ["2026", "2.026", "2025"],
    "rubro": ["21", "7", "12345"],
    "vin": ["0ZZ AP03T000121999", "short"],
    "patente": ["ZZ 465 AL", "ZZ-465"],
    "estadoavance": STAGES,
    "vendido": [
        "Vendido",
        "vendido ",
        "No vendido",
        "No  vendido",
        "PENDIENTE",
        "quizás",
    ],
    **dict.fromkeys(
        ["codigounidad", "marcamodelo", "nrosucursal", "sucursal", "origen"], CODES
    ),
}
CATALOG = [
    ("db_a", "NORTE", 2),
    ("db_b", " SUR ", 1),
    ("db_c", "NORTE", 1),
    ("db_d", "null", 3),
    ("db_e", "ÉSTE", 2),
    ("db_idle", "OESTE", 3),
]
START = datetime(2026, 3, 8, 2, 59, 59, 999_999, tzinfo=UTC)


class EdgeCaseTables(random.Random):
    def tables(self):
        operations = self.operations()
        staging = self.staging()
        tables = {
            "branch_sources": [
                {
                    "source_db": db,
                    "sucursal_origen": branch,
                    "host_group": host,
                    "view_name": "v",
                }
                for db, branch, host in CATALOG
            ],
            "branch_operations": operations,
            "target_sheet": self.sheet(operations, staging),
            "sheet_headers": [
                {"read_id": i, "cells": self.sheet_header()} for i in range(150)
            ],
            "staging_operations": staging,
            "legacy_files": self.files(),
            "workbook_rows": self.workbooks(),
            "prospect_records": self.records(),
            "prospect_state": [
                {"entity_id": entity_id, "payload": self.payload()}
                for entity_id in ["", " L1", *(f"L{i}" for i in range(0, 90, 2))]
            ],
            "audit_processes": [
                {
                    "id_proceso": process_id,
                    "nombre_proceso": name,
                    "descripcion_proceso": None,
                }
                for process_id, name in [
                    (9, "SYNC"),
                    (4, "SYNC"),
                    (5, ""),
                    (6, "STOCK"),
                ]
            ],
            "audit_runs": self.runs(),
            "audit_calls": self.calls(),
        }
        tables = {name: self.sample(rows, len(rows)) for name, rows in tables.items()}
        return tables | self.sheet_grids(tables["target_sheet"])

    def chance(self, probability):
        return self.random() < probability

    def ids(self, count):
        return sorted(self.sample(range(2, 5 * count), count - 1)) + [6 * count]

    def skewed(self, n_keys):
        return 0 if self.chance(1 / 3) else self.randrange(n_keys)

    def cell(self, name):
        person_id = self.randrange(150)
        if self.chance(0.15):
            return self.choice(NULL_LIKE_VALUES)
        if name.startswith("cuit"):
            return self.choice(
                [f"70-{person_id:08d}-5", f"70 {person_id:08d}5", "70-1"]
            )
        if name == "email":
            return self.choice(
                [f" P{person_id}@Mail.example", "none@mail.example", "a.b@c", "x"]
            )
        if name == "telefono":
            return self.choice(
                [f"0999-{person_id:06d}", "0000 0000", "123", "1" * 19, "s/n"]
            )
        if name.startswith("fecha") or name.endswith("contacto"):
            return self.choice(DATES + [f"{self.randint(1, 31):02d}/02/2024"])
        return self.choice(VALUES_BY_COLUMN.get(name, TEXTS))

    def operations(self):
        rows = []
        for arrival_no in self.ids(420):
            deal_index = self.skewed(70)
            row = {name: self.cell(name) for name in VIEW_COLUMNS}
            deal_no = f"{99_970 + deal_index}"
            row["prereserva"] = self.choice(
                [deal_no] * 8 + [f" {deal_no}\u00a0", *NULL_LIKE_VALUES[::4]]
            )
            row["fechaprereserva"] = self.choice(
                DEAL_DATES * 3 + [None, "20251231", " 20260301"]
            )
            source_db = f"db_{self.choice('abcdex')}" if deal_index else "db_b"
            rows.append({"arrival_no": arrival_no, "source_db": source_db, **row})
        # Link customers transitively: each shares an email with one neighbour and a phone with the other.
        for i, row in enumerate(rows[:40]):
            row["cuitcuil"] = f"71{i:09d}"
            row |= {
                "email": f"c{i // 2}@chain.example",
                "telefono": f"5{(i + 1) // 2:09d}",
            }
        return rows + self.choices(rows, k=20)

    def staging(self):
        rows, latest_by_deal = [], {}
        for row_id in self.ids(300):
            deal_no = self.choice([99_990 + self.skewed(50)] * 9 + [None])
            row = dict(latest_by_deal.get(deal_no, {}))
            for name in self.sample(
                LEGACY_COLUMNS, self.choice([0, 1, 6]) if row else 27
            ):
                is_numeric = name in STAGING_NUMERIC_TYPES
                row[name] = (
                    self.choice([None, 0, 420, -7]) if is_numeric else self.cell(name)
                )
            if self.chance(0.5):
                row |= {
                    name: self.cell(name) for name in ("estadoavance", "fechaproceso")
                }
            latest_by_deal[deal_no] = row | {"id": row_id, "prereserva": deal_no}
            rows.append(latest_by_deal[deal_no])
        return rows

    def sheet(self, operations, staging):
        branch_by_db = {db: branch for db, branch, _ in CATALOG}
        source_rows = [
            row | {"sucursal_origen": branch_by_db.get(row["source_db"], "norte")}
            for row in self.sample(operations, 200)
        ]
        for row in self.sample(staging, 70):
            str_row = {
                name: None if value is None else str(value)
                for name, value in row.items()
            }
            source_rows.append(
                str_row
                | {"sucursal_origen": " TEST", "nrosucursal": str_row["sucursal"]}
            )
        self.shuffle(source_rows)
        rows = []
        for sheet_row, source in zip(self.ids(len(source_rows)), source_rows):
            row = {
                name: format_for_display(name, source.get(name))
                for name in SYNC_COLUMNS
            }
            row |= {name: source.get(name) for name in self.sample(SYNC_COLUMNS, 6)}
            edited_columns = self.sample(SYNC_COLUMNS, self.choice([0, 0, 2]))
            row |= {name: self.cell(name) for name in [*edited_columns, *USER_COLUMNS]}
            rows.append({"sheet_row": sheet_row, **row})
        return rows

    def sheet_grids(self, sheet):
        """Generate edited copies of the sheet, one per header variant.

        Sheet 9 has rows in ``grid_rows`` but no entry in ``grid_sheets``.
        """
        current = list(DISPLAY_NAMES.values())
        legacy = [*current[:13], " sucursal ", "MARCA", *current[15:]]
        headers = [
            current,
            legacy,
            current[:24],
            [" ", None],
            None,
            current[::-1],
            current[:3],
        ]
        rows = []
        for sheet_id, header in [*enumerate(headers, 1), (9, [*current, "Notas"])]:
            rows += [] if header is None else [(sheet_id, 1, header)]
            for position in self.ids(250 if sheet_id == 1 else 60):
                row = self.choice(sheet) | {
                    name: self.cell(name) for name in USER_COLUMNS
                }
                if self.chance(0.1):
                    row["prereserva"] = self.choice([" by hand", "BY HAND", "1|2"])
                cells = [*(row[name] for name in DISPLAY_NAMES), None, " more "]
                rows.append(
                    (
                        sheet_id,
                        position + 1,
                        cells[: self.choice([0, 3, 14, 25, 27, 29])],
                    )
                )
        date_ranges = [("20260101", "20260430")] * 7 + [
            ("2", "3"),
            ("20260430", "20260101"),
        ]
        sheets = [
            (sheet_id, *dates)
            for sheet_id, dates in zip([*range(1, 9), 10], date_ranges)
        ]
        return {"grid_rows": self.sample(rows, len(rows)), "grid_sheets": sheets}

    def sheet_header(self):
        variants = [
            "Sucursal Origen",
            "sucursal",
            "ANIO",
            "Marca",
            "Ｖｉｎ",
            "An\u0303o",
        ]
        variants += ["Fecha  Venta", "fecha\u00a0de\u00a0entrega", "Precio\tVenta"]
        variants += ["vendido/no vendido", "´", *NULL_LIKE_VALUES]
        cells = list(DISPLAY_NAMES.values())[: self.choice([0, 3, 24, 25, 27, 27, 27])]
        for _ in range(self.choice([0, 1, 1, 4]) if cells else 0):
            index = self.choice([1, 4, 13, 14, 16, 18, 21, 23, 24, 26]) % len(cells)
            cells[index] = self.choice(
                [f" {cells[index]}".upper(), self.choice(variants)]
            )
        return (
            self.choices(NULL_LIKE_VALUES, k=3)
            if self.chance(0.05)
            else cells + self.choice([[], [None]])
        )

    def grid(self, n_rows):
        columns = self.sample(LEGACY_COLUMNS, self.choice([3, 12, 27]))
        columns += self.choices(
            ["prereserva", "color", "anio"], k=self.choice([0, 1, 3])
        )
        variants = [
            "",
            None,
            "Dato",
            "AÑO",
            "Pre-reserva.1",
            "Código",
            "eﬆado",
            "Ｖｉｎ",
            "Color.1",
        ]
        header = [
            self.choice(variants) if self.chance(0.2) else name.title()
            for name in columns
        ]
        sparse_column = self.choice(columns)
        rows = [[f"Listado {i}", ""] for i in range(self.choice([0, 0, 2, 59, 60]))]
        rows += [header] * self.choice([0, 1, 1, 1, 1])
        for i in range(n_rows):
            row = [
                (
                    f"31.000.{self.skewed(30):03d}"
                    if name == "prereserva"
                    else self.cell(name)
                )
                for name in columns
            ]
            if i < 0.6 * n_rows or self.chance(0.1):
                row[columns.index(sparse_column)] = ""
            malformed = [
                header,
                ["", *header],
                header[:7],
                [],
                self.choices(NULL_LIKE_VALUES[:7], k=4),
                row[:2],
            ]
            rows.append(
                self.choice([*malformed, row + ["x"]]) if self.chance(0.2) else row
            )
        return rows

    def workbooks(self):
        grids = [
            self.grid(400),
            [[]],
            [[None, " "], []],
            *(self.grid(i) for i in range(22)),
        ]
        return [
            {"file_name": f"book {i}.xlsx", "row_no": row_no - 9, "cells": cells}
            for i, grid in enumerate(grids)
            for row_no, cells in zip(self.ids(len(grid) + 1), grid)
        ]

    def encoded(self, rows):
        buffer = io.StringIO(self.choice(["", "\r\n\n"]), newline="")
        buffer.seek(0, io.SEEK_END)
        delimiter = self.choice(",;\t|")
        line_ending = self.choice(["\r\n", "\n", "\r"])
        csv.writer(buffer, delimiter=delimiter, lineterminator=line_ending).writerows(
            rows
        )
        # Deliberately corrupt the end of the file with stray or unclosed quotes, and with bytes
        # that are invalid in some encodings.
        buffer.write(
            self.choice(
                ["", f'"1"2"3{delimiter}4"{delimiter}""', f'5{delimiter}"open\n€']
            )
        )
        content = buffer.getvalue().encode(
            self.choice(["utf-8", "utf-8-sig", "cp1252"]), "replace"
        )
        return content + self.choice([b"", b"", b"", b"\x81", b"\xed\xa0\x80"])

    def files(self):
        contents = [self.encoded(self.grid(n)) for n in [300, *range(20)]]
        contents += [b"", b"\xef\xbb\xbf", b"\r\n\n", contents[8]]
        name_templates = [
            "x{}_20260101_090000.csv",
            "{}_120269999_9999999.txt",
            "é {}.csv",
            "{} copy.txt",
        ]
        files = [
            (self.choice(name_templates).format(i), "raw", c)
            for i, c in enumerate(contents)
        ]
        files += [("a.CSV", "raw", contents[5]), ("b.csv", "Raw", contents[5])]
        files += [("empty.csv", "history", b""), ("é 0.csv", "history", b"Cliente\nx")]
        for i in range(16):
            columns = [*self.sample(LEGACY_COLUMNS, 20), "prereserva", "color"]
            self.shuffle(columns)
            rows = [[self.cell(name) for name in columns] for _ in range(i)]
            rows = [self.choice([row] * 8 + [row[:9], row + [""]]) for row in rows]
            header = [name.capitalize().replace("Anio", "Año") for name in columns]
            files.append((f"{i}.dat", "history", self.encoded([header, *rows])))
        return [
            {
                "file_name": name,
                "folder": folder,
                "modified_at": self.time(3),
                "content": content,
            }
            for name, folder, content in files
        ]

    def payload(self):
        fields = ["b", "a", "A", " a", None]
        values = [*NULL_LIKE_VALUES[:5], " NULL"]
        entries = [
            {"field": self.choice(fields), "val": self.choice(values)}
            for _ in range(self.randrange(5))
        ]
        return self.choice([entries] * 6 + [[None, *entries], None])

    def records(self):
        rows = [
            {
                "record_no": record_no,
                "source_name": self.choice(["web", "fair", "Web"]),
                "entity_id": self.choice(
                    [f"L{self.skewed(70)}\u00a0"] * 15 + [None, " "]
                ),
                "sucursal_origen": self.choice([" norte", "éste", None, "nan"]),
                "payload": self.payload(),
            }
            for record_no in self.ids(200)
        ]
        return rows + self.choices(rows, k=20)

    def time(self, window_hours):
        return START + timedelta(hours=self.randrange(window_hours))

    def runs(self):
        return [
            {
                "run_id": run_id,
                "id_proceso": self.choice([None] * 8 + [4, 77]),
                "process_name": self.choice(
                    ["SYNC", "sync", "STOCK", "NEW", "OTHER", "", None]
                ),
                "process_description": self.choice([None, "first", "second"]),
                "create_if_missing": self.chance(0.4),
                "started_at": self.time(30),
                "ended_at": self.choice([None, self.time(30)]),
            }
            | ({"id_proceso": 4} if run_id == 0 else {})
            for run_id in range(-5, 60)
        ]

    def calls(self):
        kinds = [
            "insert",
            "update",
            "update",
            "set_metric",
            "add_metric",
            "add_metric",
            "detail",
        ]
        kinds += [*kinds, "info", "delete", "warning", "error", "INFO"]
        kinds += ["mark_success", "mark_warning", "mark_error"]
        messages = [
            *NULL_LIKE_VALUES,
            *TEXTS,
            " [SOURCE_ERROR]\nhost 1",
            "[SOURCE_ERROR] 2",
            "[source_error]",
        ]
        metrics = ["noop", "Noop", " noop", "inserts", "", None]
        long_texts = ["é🏠" * n for n in (1_000, 2_499, 4_996, 5_000, 12_000)]
        rows = []
        for call_id in self.ids(900):
            kind = self.choice(kinds)
            bodies = metrics if "metric" in kind else messages
            is_long = "metric" not in kind and self.chance(0.06)
            entries = self.choices(messages * 2 + long_texts, k=self.randrange(5))
            rows.append(
                {
                    "call_id": call_id - 500,
                    "run_id": self.skewed(66),
                    "called_at": self.time(30),
                    "kind": kind,
                    "body": self.choice(long_texts if is_long else bodies),
                    "amount": self.choice([None, 0, 5, -2]),
                    "entries": self.choice([entries] * 5 + [None]),
                }
            )
        return rows
