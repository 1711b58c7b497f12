"""Schemas of the eight monthly source files and their string-typed staging tables."""

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class Source:
    """A source file; `headers` maps each staging column, in order, to its CSV header."""

    file_name: str
    headers: dict[str, str]

    @property
    def columns(self) -> list[str]:
        """The staging columns that come from the file."""
        return list(self.headers)

    @property
    def schema(self) -> StructType:
        """The staging table's schema: the file's columns followed by its month (`period`)."""
        return StructType(
            [StructField(name, StringType()) for name in (*self.headers, "period")]
        )


SOURCES = {
    "stg_institutions": Source(
        "Instituciones.csv",
        {
            "institution_id": "CÉDULA",
            "institution_name": "NOMBRE",
            "geo_zone": "ZONA",
            "joined_on": "FECHA_INGRESO",
        },
    ),
    "stg_suppliers": Source(
        "Proveedores.csv",
        {
            "supplier_id": "CÉDULA",
            "supplier_name": "NOMBRE",
            "supplier_type": "TIPO",
            "supplier_size": "TAMAÑO",
            "geo_zone": "ZONA",
            "registered_on": "FECHA_REGISTRO",
        },
    ),
    "stg_tenders": Source(
        "Concursos.csv",
        {
            "tender_no": "CONCURSO",
            "institution_id": "INSTITUCIÓN",
            "published_on": "FECHA_PUBLICACIÓN",
            "procedure_no": "PROCEDIMIENTO",
            "procedure_type": "TIPO",
            "procedure_mode": "MODALIDAD",
            "tender_status": "ESTADO",
            "tender_title": "TÍTULO",
            "opens_on": "FECHA_APERTURA",
            "object_class": "CLASE",
            "estimated_amount": "MONTO",
        },
    ),
    "stg_tender_lines": Source(
        "LíneasConcurso.csv",
        {
            "tender_no": "CONCURSO",
            "line_no": "LÍNEA",
            "lot_no": "LOTE",
            "quantity": "CANTIDAD",
            "unit_price": "PRECIO",
            "currency": "MONEDA",
            "fx_rate": "CAMBIO",
            "product_code": "CÓDIGO",
            "reserved_amount": "MONTO",
            "description": "DESCRIPCIÓN",
        },
    ),
    "stg_offers": Source(
        "Ofertas.csv",
        {
            "tender_no": "CONCURSO",
            "offer_no": "OFERTA",
            "supplier_id": "PROVEEDOR",
            "offered_on": "FECHA",
            "offer_type": "TIPO",
        },
    ),
    "stg_offer_lines": Source(
        "LíneasOferta.csv",
        {
            "offer_no": "OFERTA",
            "line_no": "LÍNEA",
            "product_code": "CÓDIGO",
            "quantity": "CANTIDAD",
            "unit_price": "PRECIO",
            "currency": "MONEDA",
            "fx_rate": "CAMBIO",
        },
    ),
    "stg_awards": Source(
        "Adjudicaciones.csv",
        {
            "tender_no": "CONCURSO",
            "institution_id": "INSTITUCIÓN",
            "procedure_no": "PROCEDIMIENTO",
            "procedure_title": "TÍTULO",
            "line_no": "LÍNEA",
            "product_code": "CÓDIGO",
            "awarded_on": "FECHA",
            "line_amount": "MONTO",
        },
    ),
    "stg_award_lines": Source(
        "LíneasAdjudicación.csv",
        {
            "tender_no": "CONCURSO",
            "offer_no": "OFERTA",
            "line_no": "LÍNEA",
            "product_code": "CÓDIGO",
            "supplier_id": "PROVEEDOR",
            "quantity": "CANTIDAD",
            "unit_price": "PRECIO",
            "currency": "MONEDA",
            "fx_rate": "CAMBIO",
        },
    ),
}

DROP_FILES_SCHEMA = "file_id bigint, period string, fetched_at timestamp, file_name string, csv_text string"
SEGMENT_NAMES_SCHEMA = "segment_code string, segment_name string"

# String columns that represent dates or numbers in every staging table where they appear.
DATE_COLUMNS = frozenset(
    {
        "joined_on",
        "registered_on",
        "published_on",
        "opens_on",
        "offered_on",
        "awarded_on",
    }
)
NUMBER_COLUMNS = frozenset(
    {
        "quantity",
        "unit_price",
        "fx_rate",
        "estimated_amount",
        "reserved_amount",
        "line_amount",
    }
)

# Standard company sizes in the supplier register, in ascending order.
SUPPLIER_SIZES = ("Microemprendedor", "Pequeña", "Mediana", "Grande")

TENDER_LINE = ("tender_no", "line_no")
OFFER_LINE = ("offer_no", "line_no")
AWARD_LINE = (*TENDER_LINE, "offer_no")
