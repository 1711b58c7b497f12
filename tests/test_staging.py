import logging
from collections import defaultdict

import pytest
from tenderlake.sources.csv_drops import read_records, with_target
from tenderlake.sources.landing import read_landing_folder
from tenderlake.sources.schemas import SOURCES
from tests import made_up
from tests.compare import assert_same_rows

# These test files are synthetic and deliberately malformed.
HEADER = "CÉDULA;NOMBRE;ZONA;FECHA_INGRESO"
EDGE_CASE_DROPS = made_up.drop_files(
    (
        "202601",
        1,
        "Instituciones.csv",
        f"{HEADER}\nold;Superseded;;\ntoo;many;fields;are;here\n",
    ),
    ("202601", 1, "Ofertas.csv", "CONCURSO;OFERTA\nT1;only in the older download"),
    (
        "202601",
        2,
        " INSTITUCIONES.CSV ",
        f'\N{BOM}{HEADER}\r\n007;"a;""b""\r\n\r\nc"; x ;""\r\n\n',
    ),
    (
        "202601",
        2,
        "instituciones.csv",
        '"zona";Extra; Cédula ;ZONA\nlost;?;1;kept\nlost;?;2\n',
    ),
    (
        "202601",
        2,
        "instituciones.csv",
        f'\n{HEADER}\n;;;\n \n""\n1;2;3;4;\n5;pipe 1/2";z;""""',
    ),
    (
        "202601",
        2,
        "instituciones.csv",
        HEADER + '\n9;"' + 'long ""text"";\n' * 5000 + '";;\n',
    ),
    ("202601", 2, "LíneasOferta.csv", "OFERTA;LÍNEA\nsame;1\nsame;1\n"),
    ("202601", 2, "Otros.csv", 'never "read'),
    ("202601", 2, "Otros.csv", ""),
    ("202602", 3, "Instituciones.csv", f"{HEADER}\n"),
    ("202602", 3, "Proveedores.csv", ""),
    ("202603", 4, "Otros.csv", "A;B\n"),
    ("202610", 5, "Instituciones.csv", f"{HEADER}\nfuture;;;\n"),
)
STAGED = {
    "stg_institutions": [
        ("1", "One", None, None, f"20260{month}") for month in (1, 2, 3)
    ],
    "stg_tenders": [("T1", *[None] * 10, "202601")] * 2,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return made_up.write_export(
        tmp_path_factory.mktemp("odd"), STAGED | {"drop_files": EDGE_CASE_DROPS}
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def export(request):
    return request.getfixturevalue(request.param)


def read_staged_months(folder):
    rows_by_partition = defaultdict(list)
    for table_name in SOURCES:
        for *fields, period in made_up.read_rows(folder, table_name):
            rows_by_partition[table_name, period].append(fields)
    return rows_by_partition


@pytest.mark.parametrize("piece_bytes", [23, 150])
def test_chunked_read_matches_whole_file_read(spark, tmp_path, piece_bytes):
    # Synthetic records whose quotes and line breaks fall on chunk boundaries.
    records = [
        '1;"two\nlines"',
        '2;"a ""cut\r\n"" ; word"',
        '3;5" pipe',
        "",
        "4",
        "5;a;b",
        "6;ñ",
    ]
    path = tmp_path / "land ed" / "202601" / "Instituciones.csv"
    path.parent.mkdir(parents=True)
    long_record = '7;"' + "x\n" * 40 + '"'
    path.write_text(
        "\r\n".join(['\ufeff"CÉDULA";NOMBRE', *records * 4, long_record, "8;end"])
    )

    def read_and_parse(**options):
        chunks_df = read_landing_folder(spark, str(tmp_path / "land ed"), **options)
        return (
            chunks_df.count(),
            read_records(with_target(chunks_df)).dropna(subset="kept").collect(),
        )

    (baseline_chunk_count, baseline_rows), (chunk_count, chunked_rows) = (
        read_and_parse(),
        read_and_parse(piece_bytes=piece_bytes),
    )
    assert (baseline_chunk_count, chunk_count, len(baseline_rows)) == (
        1,
        -(-path.stat().st_size // piece_bytes),
        26,
    )
    assert_same_rows(chunked_rows, baseline_rows)
