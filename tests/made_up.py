"""Small test exports. All names, IDs and corrupted values are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tenderlake.sources.schemas import SOURCES, SUPPLIER_SIZES

_SCHEMAS = {
    **{
        name: pa.schema([(column, pa.string()) for column in source.schema.names])
        for name, source in SOURCES.items()
    },
    "segment_names": pa.schema(
        [("segment_code", pa.string()), ("segment_name", pa.string())]
    ),
    "drop_files": pa.schema(
        [
            ("file_id", pa.int64()),
            ("period", pa.string()),
            ("fetched_at", pa.timestamp("us", "UTC")),
            ("file_name", pa.string()),
            ("csv_text", pa.string()),
        ]
    ),
}
_PERIODS = ("202607", "202608", "202609")
_SEGMENTS = ("07", "10", "20", "30", "40", "99")
_CODES = [f"{segment}{number:014d}" for segment in _SEGMENTS for number in (1, 2, 3)]
_EDGE_CASE_CODES = [
    _CODES[0][1:],
    f" {_CODES[4]} ",
    f"{_CODES[5]}00000001",
    f"00{_CODES[6]}",
    "P1",
    "",
]
_EDGE_CASE_NUMBERS = [
    "0",
    "-5",
    " 12.5 ",
    "1e3",
    ".5",
    "1,5",
    "12d",
    "NaN",
    "1e999",
    "",
]
_EDGE_CASE_DATES = ["2025", "31/02/2026", "05/01/26", "25/08/2026 10:00", "n/d", ""]
_DESCRIPTIONS = [
    "Tubo",
    "tubo",
    " Tubo ",
    "",
    " ",
    'Caño\t1/2"\nlargo',
    "\N{PACKAGE}" * 600,
]


def write_export(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write an export containing every table and return its path. Omitted tables are empty."""
    for table_name in _SCHEMAS:
        add_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def add_file(folder: Path, table_name: str, rows: list[tuple]) -> None:
    """Append one Parquet file to an export table."""
    table_dir = Path(folder, f"{table_name}.parquet")
    schema = _SCHEMAS[table_name]
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def make_staging_row(table_name: str, period: str, **values: str) -> tuple:
    """Build a staging table row. Omitted columns are null."""
    return (*(values.get(column) for column in SOURCES[table_name].columns), period)


def read_rows(folder: str, table_name: str) -> list[tuple]:
    """Read the rows of an export table as tuples."""
    records = pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()
    return [tuple(record.values()) for record in records]


def drop_files(*files: tuple[str, int, str, str]) -> list[tuple]:
    """Build `drop_files` rows from (period, fetch day in September 2026, file name, CSV text)."""
    return [
        (
            file_id,
            period,
            datetime(2026, 9, day, tzinfo=timezone.utc),
            file_name,
            csv_text,
        )
        for file_id, (period, day, file_name, csv_text) in enumerate(files)
    ]


def generate_dirty_staging(
    seed: int = 7, num_tenders: int = 70
) -> dict[str, list[tuple]]:
    """Generate staging data with hot keys, null keys, duplicates, revisions and malformed values."""
    generator = _MarketGenerator(random.Random(seed))
    generator.list_parties()
    for i in range(num_tenders):
        generator.hold_tender(
            f"T{i}", offers=150 if i == 0 else generator.draw.randrange(7)
        )
    segment_names = [(code, f"Segment {code}") for code in _SEGMENTS[:-1]]
    return generator.tables | {"segment_names": segment_names}


class _MarketGenerator:
    def __init__(self, rng: random.Random):
        self.draw = rng
        self.tables = {name: [] for name in SOURCES}
        self.buyers = [f"B{i}" for i in range(7)]
        self.suppliers = [f"{i:05d}" for i in range(36)]

    def list_parties(self) -> None:
        joined_on = date(2020, 2, 29)
        for buyer in self.buyers[:-1]:
            name = f"Board {self.draw.randrange(5)}"
            self.stage(
                "stg_institutions", lambda: (buyer, name, "North", self.day(joined_on))
            )
        for supplier in self.suppliers[:-3]:
            self.stage(
                "stg_suppliers",
                lambda: (supplier, *self.listing(), self.day(joined_on)),
            )

    def hold_tender(self, tender: str, offers: int) -> None:
        buyer = self.often_first(self.buyers)
        age_days = 40 if offers > 100 else int(500 * self.draw.random() ** 2)
        published_on = date(2026, 8, 31) - timedelta(age_days)
        closes_on = published_on + timedelta(self.draw.randrange(40))

        def make_header() -> tuple:
            kind = self.draw.choice("ABC")
            status = self.draw.choice(["Open", "Closed"])
            fields = (
                self.day(published_on),
                f"P-{tender}",
                kind,
                "Fixed",
                status,
                f"Title {tender}",
            )
            return tender, buyer, *fields, self.day(closes_on), "Goods", self.number()

        self.stage("stg_tenders", make_header)
        bids = {
            f"{tender}-{i}": self.often_first(self.suppliers) for i in range(offers)
        }
        for offer, supplier in bids.items():
            offered_on = closes_on - timedelta(self.draw.randrange(3))
            self.stage(
                "stg_offers",
                lambda: (tender, offer, supplier, self.day(offered_on), "Main"),
            )
        for line in ["1", "2", "10", "01"][
            : 2 if offers > 100 else self.draw.randint(1, 4)
        ]:
            self.hold_line(tender, line, buyer, closes_on, bids)

    def hold_line(
        self, tender: str, line: str, buyer: str, closes_on: date, bids: dict
    ) -> None:
        def make_tender_line() -> tuple:
            description = self.draw.choice(_DESCRIPTIONS)
            return (
                tender,
                line,
                "1",
                *self.money(),
                self.code(),
                self.number(),
                description,
            )

        def make_award() -> tuple:
            awarded_on = self.day(closes_on + timedelta(self.draw.randrange(-30, 120)))
            return (
                tender,
                buyer,
                f"P-{tender}",
                "Title",
                line,
                self.code(),
                awarded_on,
                self.number(),
            )

        self.stage("stg_tender_lines", make_tender_line)
        for offer in bids:
            self.stage(
                "stg_offer_lines", lambda: (offer, line, self.code(), *self.money())
            )
        candidates = [*bids.items(), ("unrecorded", self.suppliers[1])]
        for offer, winner in self.draw.choices(
            candidates, k=self.draw.choice([0, 1, 1, 2])
        ):
            self.stage("stg_awards", make_award)
            self.stage(
                "stg_award_lines",
                lambda: (tender, offer, line, self.code(), winner, *self.money()),
            )

    def stage(self, table_name: str, row_factory) -> None:
        for _ in range(self.draw.choice([1, 1, 1, 2, 3])):
            row = [
                None if self.draw.random() < 0.03 else value for value in row_factory()
            ]
            num_copies = self.draw.choice([1, 1, 1, 2])
            self.tables[table_name] += [(*row, self.draw.choice(_PERIODS))] * num_copies

    def often_first(self, values: list[str]) -> str:
        return values[0] if self.draw.random() < 1 / 3 else self.draw.choice(values)

    def listing(self) -> tuple:
        name = self.draw.choice(
            ["TÉCNICA UNO S.A.", "Tecnica Dos", "SxAx Tres", "Cuatro s.a."]
        )
        return name, "Company", self.draw.choice([*SUPPLIER_SIZES, "pequeña"]), "South"

    def code(self) -> str:
        return self.often_first(
            _EDGE_CASE_CODES if self.draw.random() < 0.15 else _CODES
        )

    def number(self) -> str:
        if self.draw.random() < 0.1:
            return self.draw.choice(_EDGE_CASE_NUMBERS)
        return str(10 * self.draw.randint(1, 20))

    def money(self) -> tuple:
        currency = self.draw.choice(["CRC"] * 6 + ["USD", "USD", "EUR", "crc"])
        fx_rate = self.draw.choice(["500", "500", "500", "512.5", "0", "-1"])
        return self.number(), self.number(), currency, fx_rate

    def day(self, day: date) -> str:
        if self.draw.random() < 0.05:
            return self.draw.choice(_EDGE_CASE_DATES)
        date_formats = ["%Y-%m-%d 00:00:00.0000000", "%d/%m/%Y", " %Y/%m/%d "]
        return day.strftime(self.draw.choice(date_formats))
