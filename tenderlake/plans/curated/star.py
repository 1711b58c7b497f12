"""Access to the star schema, either read from a published release or derived from staging."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_format, lit

from tenderlake.functions.parsing import parse_catalogue_segment, product_key
from tenderlake.operators.joins import lookup_join, union_by_name
from tenderlake.operators.peers import select_null_key_rows
from tenderlake.plans.curated import dimensions, facts
from tenderlake.session import map_concurrently
from tenderlake.sources.published import Release, get_current_release
from tenderlake.sources.schemas import TENDER_LINE
from tenderlake.sources.scratch import materialize
from tenderlake.sources.warehouse import Staging, Warehouse, open_staging

CURATED_FOLDER = "curated"

COLUMNS = {
    "dim_products": "product_code description segment segment_name".split(),
    "fact_tender_lines": """
        tender_no line_no lot_no institution_id published_on procedure_no procedure_type
        procedure_mode tender_status tender_title opens_on object_class product_code currency
        fx_rate estimated_amount quantity unit_price line_amount description awarded
    """.split(),
    "fact_offer_lines": """
        offer_no line_no tender_no supplier_id offered_on offer_type product_code quantity currency
        fx_rate unit_price line_amount budget_ratio bidders relative_price
    """.split(),
    "fact_award_lines": """
        tender_no line_no offer_no institution_id procedure_no procedure_title awarded_on
        supplier_id product_code quantity currency fx_rate line_amount unit_price
    """.split(),
    "dim_institutions": """
        institution_id institution_name geo_zone joined_on awarded_suppliers
    """.split(),
    "dim_suppliers": """
        supplier_id supplier_name supplier_type supplier_size geo_zone registered_on offers_made
        offers_won success_rate products_offered
    """.split(),
}

# Fact tables are partitioned by tender publication month.
FACTS = ("fact_tender_lines", "fact_offer_lines", "fact_award_lines")
MONTH_COLUMN = "published_month"
STORED_COLUMNS = COLUMNS | {name: [*COLUMNS[name], MONTH_COLUMN] for name in FACTS}
_UNDATED_MONTH = "000000"

# Derived offer columns that depend on the tender line, mapped to the base columns they require.
_DERIVED_COLUMN_INPUTS = {
    "budget_ratio": (*TENDER_LINE, "line_amount"),
    MONTH_COLUMN: TENDER_LINE,
    "bidders": (*TENDER_LINE, "supplier_id"),
    "relative_price": (
        *TENDER_LINE,
        "offer_no",
        "supplier_id",
        "quantity",
        "unit_price",
    ),
}
BASE_OFFER_COLUMNS = [
    name for name in COLUMNS["fact_offer_lines"] if name not in _DERIVED_COLUMN_INPUTS
]
_TRACK_RECORD_COLUMNS = frozenset(
    {"offers_made", "offers_won", "success_rate", "products_offered"}
)


class StarSchema(ABC):
    """Interface to the six curated tables. Accessors return all columns if none are specified."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def _rows(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Return a table with at least the given columns."""

    @abstractmethod
    def keep(self, gather: bool = False, **columns_by_table: Collection[str]) -> None:
        """Declare columns that will be read more than once so they can be materialized.

        Setting `gather` adds a hot-key check but saves one shuffle each for offers and awards.
        """

    def newest_publication(self) -> date | None:
        """Return the latest tender publication date."""
        return self.tender_lines("published_on").agg(F.max("published_on")).first()[0]

    def since(self, month: str) -> "StarSchema":
        """Return a view that may prune facts for tenders published before `month`."""
        return self

    def table(self, name: str, *columns: str) -> DataFrame:
        """Return the given columns of a curated table, or all columns by default."""
        selected_columns = list(dict.fromkeys(columns)) or COLUMNS[name]
        return self._rows(name, selected_columns).select(*selected_columns)

    def create_views(self) -> None:
        """Register each curated table as a temporary view for `spark.sql`."""
        for name in COLUMNS:
            self.table(name).createOrReplaceTempView(name)

    def tender_lines(self, *columns: str) -> DataFrame:
        """Return tender lines, one row per (tender_no, line_no)."""
        return self.table("fact_tender_lines", *columns)

    def offer_lines(self, *columns: str) -> DataFrame:
        """Return offer lines, one row per (offer_no, line_no)."""
        return self.table("fact_offer_lines", *columns)

    def award_lines(self, *columns: str) -> DataFrame:
        """Return award lines, one row per (tender_no, line_no, offer_no)."""
        return self.table("fact_award_lines", *columns)

    def offers_on(
        self,
        lines: DataFrame,
        *columns: str,
        selective: bool = False,
        near: bool = False,
    ) -> DataFrame:
        """Inner join offers to the given tender lines. Set `selective` if there are few lines."""
        return lookup_join(
            self.offer_lines(*TENDER_LINE, *columns), lines, TENDER_LINE, "inner", near
        )

    def with_product(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Add product dimension columns, which are null for unmatched product codes."""
        products = self.table("dim_products", "product_code", *columns)
        return lookup_join(
            lines.withColumn("product_key", product_key("product_code")),
            products.withColumnRenamed("product_code", "product_key"),
            ["product_key"],
        ).drop("product_key")

    def evident_segment(self) -> Column:
        """Return the segment of `product_code` if it is known without `with_product`, else null."""
        return lit(None).cast("int")

    def with_institution(
        self, df: DataFrame, *columns: str, how: str = "left"
    ) -> DataFrame:
        """Add institution dimension columns. An inner join drops rows with no matching buyer."""
        buyers = self.table("dim_institutions", "institution_id", *columns)
        return lookup_join(df, buyers, ["institution_id"], how)

    def with_supplier(
        self, df: DataFrame, *columns: str, how: str = "left"
    ) -> DataFrame:
        """Add supplier dimension columns. An inner join drops rows with no matching supplier."""
        suppliers = self.table("dim_suppliers", "supplier_id", *columns)
        return lookup_join(df, suppliers, ["supplier_id"], how)


class PublishedStar(StarSchema):
    """A published snapshot of the star schema, unaffected by later rebuilds."""

    def __init__(self, release: Release, first_month: str = _UNDATED_MONTH):
        super().__init__(release.spark)
        self._release = release
        self._first_month = first_month
        self._opened: dict[str, DataFrame] = {}

    def keep(self, gather: bool = False, **columns_by_table: Collection[str]) -> None:
        """Do nothing, since published tables are already materialized."""

    def newest_publication(self) -> date | None:
        """Return the latest publication date, scanning only the latest month partition."""
        latest_month_star = self.since(
            max(self._release.partitions(FACTS[0]), default=_UNDATED_MONTH)
        )
        return StarSchema.newest_publication(latest_month_star)

    def since(self, month: str) -> StarSchema:
        """Return a view that prunes partitions before `month` without listing their files."""
        return PublishedStar(self._release, month)

    def _rows(self, name: str, columns: Sequence[str]) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._release.read(
                name, lambda month: month >= self._first_month
            )
        return self._opened[name]


class DerivedStar(StarSchema):
    """A star schema derived from staging on demand, computing only what each caller needs."""

    def __init__(self, spark: SparkSession, staging: Staging):
        super().__init__(spark)
        self._staging = staging
        self._kept: dict[str, DataFrame] = {}

    def keep(self, gather: bool = False, **columns_by_table: Collection[str]) -> None:
        """Deduplicate, cast and materialize the given columns in scratch tables for reuse."""
        missing_columns = {
            name: _resolve_base_columns(columns)
            for name, columns in columns_by_table.items()
            if not self._is_kept(name, _resolve_base_columns(columns))
        }
        materialized_dfs = map_concurrently(
            self.spark,
            lambda name: self._store(name, missing_columns[name], gather),
            missing_columns,
        )
        self._kept.update(zip(missing_columns, materialized_dfs, strict=True))

    def offers_on(
        self,
        lines: DataFrame,
        *columns: str,
        selective: bool = False,
        near: bool = False,
    ) -> DataFrame:
        """Inner join offers to the given tender lines.

        With `selective`, the join runs before derived columns are computed. This is safe because
        offers are only compared within a tender line.
        """
        if _DERIVED_COLUMN_INPUTS.keys().isdisjoint(columns) or self._is_kept(
            FACTS[1], columns
        ):
            return super().offers_on(lines, *columns, near=near)
        if not selective:
            offer_columns = list(dict.fromkeys([*TENDER_LINE, *columns]))
            return lookup_join(
                self._offers_with_line(offer_columns, near),
                lines,
                TENDER_LINE,
                "inner",
                near,
            )
        matched_offers = materialize(
            super().offers_on(lines, *_resolve_base_columns(columns))
        )
        return self._compared(matched_offers, columns).select(
            *dict.fromkeys([*lines.columns, *columns])
        )

    def evident_segment(self) -> Column:
        """Parse the segment directly from `product_code`.

        The catalogue is built from the same staging data as the facts, so it has all their products.
        """
        return parse_catalogue_segment("product_code")

    def adopt(self, name: str, materialized_df: DataFrame) -> None:
        """Register a materialized copy of a table for subsequent reads."""
        self._kept[name] = materialized_df

    def _store(self, name: str, columns: Sequence[str], gather: bool) -> DataFrame:
        build_fact = {FACTS[1]: facts.offer_lines, FACTS[2]: facts.award_lines}.get(
            name
        )
        if not (gather and build_fact and columns):
            return materialize(self.table(name, *columns))
        df = build_fact(self._staging, columns, gather=True)
        return materialize(df.select(*dict.fromkeys(columns)))

    def _is_kept(self, name: str, columns: Collection[str]) -> bool:
        return name in self._kept and set(columns) <= set(self._kept[name].columns)

    def _rows(self, name: str, columns: Sequence[str]) -> DataFrame:
        if self._is_kept(name, columns):
            return self._kept[name]
        match name:
            case "fact_tender_lines":
                return self._tender_lines(columns)
            case "fact_offer_lines":
                return self._offer_lines(columns)
            case "fact_award_lines":
                return self._beside_line(
                    facts.award_lines(self._staging, columns), columns
                )
            case "dim_products":
                return dimensions.products(self._staging, columns)
            case "dim_institutions":
                return self._institutions(columns)
            case "dim_suppliers":
                return self._suppliers(columns)
        raise KeyError(name)

    def _tender_lines(self, columns: Sequence[str]) -> DataFrame:
        if MONTH_COLUMN not in columns:
            return facts.tender_lines(self._staging, columns)
        return with_month(facts.tender_lines(self._staging, [*columns, "published_on"]))

    def _offer_lines(self, columns: Sequence[str]) -> DataFrame:
        if _DERIVED_COLUMN_INPUTS.keys().isdisjoint(columns):
            return facts.offer_lines(self._staging, columns)
        keyed_offers = self._offers_with_line(columns)
        null_key_offers = select_null_key_rows(
            self.offer_lines(*_resolve_base_columns(columns)), TENDER_LINE
        )
        return union_by_name(
            [
                keyed_offers,
                null_key_offers.withColumn(MONTH_COLUMN, lit(_UNDATED_MONTH)),
            ]
        )

    def _offers_with_line(
        self, columns: Sequence[str], near: bool = False
    ) -> DataFrame:
        """Return offers with a non-null line key, processed separately to shuffle them only once."""
        self.keep(fact_offer_lines=columns)
        keyed_offers = self.offer_lines(*_resolve_base_columns(columns)).dropna(
            subset=list(TENDER_LINE)
        )
        return self._compared(keyed_offers, columns, near).select(*columns)

    def _compared(
        self, offers: DataFrame, columns: Sequence[str], near: bool = False
    ) -> DataFrame:
        if "relative_price" in columns:
            offers = facts.with_competition(offers)
            if "line_amount" in _resolve_base_columns(columns):
                # Recomputing the amount is cheaper than including it in the shuffle.
                offers = facts.with_line_amount(offers)
        elif "bidders" in columns:
            offers = facts.with_bidders(offers, near)
        return self._beside_line(offers, columns)

    def _beside_line(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add the requested columns derived from the tender line, preserving unmatched rows."""
        dependencies = {"budget_ratio": "line_amount", MONTH_COLUMN: "published_on"}
        line_columns = [
            source for name, source in dependencies.items() if name in columns
        ]
        if line_columns:
            lines = self.tender_lines(*TENDER_LINE, *line_columns)
            df = lookup_join(
                df, lines.withColumnRenamed("line_amount", "budget"), TENDER_LINE
            )
        if "budget_ratio" in columns:
            df = df.withColumn("budget_ratio", facts.budget_ratio())
        return with_month(df) if MONTH_COLUMN in columns else df

    def _institutions(self, columns: Sequence[str]) -> DataFrame:
        institutions = facts.current(
            self._staging("stg_institutions"), ["institution_id"], columns
        )
        if "awarded_suppliers" not in columns:
            return institutions
        awards = self.award_lines("institution_id", "supplier_id")
        return dimensions.with_awarded_suppliers(institutions, awards)

    def _suppliers(self, columns: Sequence[str]) -> DataFrame:
        suppliers = facts.current(
            self._staging("stg_suppliers"), ["supplier_id"], columns
        )
        if _TRACK_RECORD_COLUMNS.isdisjoint(columns):
            return suppliers
        offer_columns = ("offer_no", "supplier_id", "product_code")
        self.keep(fact_offer_lines=offer_columns)
        return dimensions.with_track_record(
            suppliers,
            self.offer_lines(*offer_columns),
            self.award_lines("offer_no", "supplier_id"),
        )


def open_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Open the published star schema in `data_dir`, or derive it from staging if there is none."""
    release = get_current_release(
        spark, Warehouse(spark, data_dir).folder(CURATED_FOLDER)
    )
    return (
        PublishedStar(release)
        if release
        else DerivedStar(spark, open_staging(spark, data_dir))
    )


def filter_by_supplier(df: DataFrame, supplier_id: str | None) -> DataFrame:
    """Filter to one supplier, or return all rows if `supplier_id` is None."""
    return df if supplier_id is None else df.filter(df.supplier_id == supplier_id)


def store_table(release: Release, name: str, df: DataFrame) -> DataFrame:
    """Write a curated table's `STORED_COLUMNS` to a release and return the stored table."""
    df = df.select(*STORED_COLUMNS[name])
    if name in FACTS:
        return release.write_partitions(name, df, MONTH_COLUMN)
    return release.write(name, df)


def with_month(df: DataFrame) -> DataFrame:
    """Derive `MONTH_COLUMN` from `published_on`. Null dates get a sentinel that sorts first."""
    month = date_format("published_on", "yyyyMM")
    return df.withColumn(MONTH_COLUMN, coalesce(month, lit(_UNDATED_MONTH)))


def _resolve_base_columns(columns: Collection[str]) -> list[str]:
    return [
        source
        for name in columns
        for source in _DERIVED_COLUMN_INPUTS.get(name, (name,))
    ]
