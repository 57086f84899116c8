"""Cell grids of file drops and hand-kept sheets, turned into typed tables.

A grid row is ``(file_path, sheet, row_no, cells)``. Sheets carry one or two
header rows, then data until the first row whose key (first) cell is blank;
everything from that row on is notes or padding. Export drops carry one
header row and are matched to columns by header name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.time import parse_local, serial_to_date, serial_to_timestamp
from tidemart.sources.schemas import GRID_ROWS as GRID_SCHEMA

SHEET_ROOT = "sheets/"
DROP_ROOT = "drops/"
EXPORT_KINDS = ("commission", "remix", "network")
MISSING = ("", "-")


def blank(c: Column) -> Column:
    """A missing or empty cell."""
    return c.isNull() | (c == F.lit(""))


def cell(i: int) -> Column:
    """Cell ``i`` (0-based) of the row; NULL past the end."""
    return F.get(F.col("cells"), i)


def text(i: int) -> Column:
    """Cell ``i`` with '' and '-' as NULL."""
    c = cell(i)
    return F.when(c.isin(*MISSING), None).otherwise(c)


def number(i: int, to: str = "decimal(20,5)") -> Column:
    """Cell ``i`` as a number; blank, '-' or unparsable text gives NULL."""
    return F.trim(text(i)).try_cast(to)


def header_rows_of(path: Column) -> Column:
    """Header row count of a sheet file: two for the targets sheet, one elsewhere."""
    return F.when(path == F.lit("sheets/targets.xlsx"), F.lit(2)).otherwise(F.lit(1))


def sheet_data_rows(grid: DataFrame, file_path: str | None = None, sheet: str | None = None,
                    header_rows: int | Column | None = None) -> DataFrame:
    """Data rows of sheet grids: after the header rows, before the first blank key cell.

    The stop row is a per-(file, sheet) minimum, computed as an aggregate and
    joined back, so no sheet has to be held by one task in a window. Rows
    already split this way (marked by a ``data_row`` column) are only
    filtered to the requested sheet.
    """
    if "data_row" in grid.columns:
        rows = grid
        if file_path is not None:
            rows = rows.where(F.col("file_path") == file_path)
        if sheet is not None:
            rows = rows.where(F.col("sheet") == sheet)
        return rows
    g = grid.where(F.col("file_path").startswith(SHEET_ROOT))
    if file_path is not None:
        g = g.where(F.col("file_path") == file_path)
    if sheet is not None:
        g = g.where(F.col("sheet") == sheet)
    hr = header_rows_of(F.col("file_path")) if header_rows is None else (
        header_rows if isinstance(header_rows, Column) else F.lit(header_rows))
    g = g.withColumn("__hr", hr)
    body = g.where(F.col("row_no") >= F.col("__hr"))
    stops = (body.where(blank(cell(0))).groupBy("file_path", "sheet")
             .agg(F.min("row_no").alias("__stop")))
    rows = body.join(stops, ["file_path", "sheet"], "left").where(
        F.col("__stop").isNull() | (F.col("row_no") < F.col("__stop")))
    return rows.drop("__stop", "__hr").withColumn("data_row", F.lit(True))


def sheet_records(grid: DataFrame) -> DataFrame:
    """Every sheet's data rows as ``map<header, cell>`` records; blank cells map to NULL.

    The last header row names the columns; cells keep their text exactly.
    """
    g = grid.where(F.col("file_path").startswith(SHEET_ROOT)).withColumn(
        "__hr", header_rows_of(F.col("file_path")))
    headers = (g.where(F.col("row_no") == F.col("__hr") - 1)
               .select("file_path", "sheet", F.col("cells").alias("__header")))
    data = sheet_data_rows(grid)
    joined = data.join(headers, ["file_path", "sheet"], "left")
    entries = F.transform(
        F.filter(F.arrays_zip(F.col("__header").alias("h"),
                              F.sequence(F.lit(0), F.greatest(F.size("__header") - 1, F.lit(0))).alias("i")),
                 lambda e: e["h"].isNotNull() & (e["h"] != "")),
        lambda e: F.struct(e["h"].alias("key"),
                           F.when(blank(F.get(F.col("cells"), e["i"])), None)
                           .otherwise(F.get(F.col("cells"), e["i"])).alias("value")))
    return joined.select("file_path", "sheet", "row_no",
                         F.map_from_entries(entries).alias("record"))


# Typed hand-kept sheets. Each reads its cells by position, as laid out in the
# sheet, and returns typed columns.

def sheet_targets(grid: DataFrame) -> DataFrame:
    """Monthly anchor targets in units of 10,000 yuan; blank targets are 0; repeats kept."""
    rows = sheet_data_rows(grid, "sheets/targets.xlsx", "targets", 2)
    return rows.select(
        cell(0).alias("month"),
        cell(1).alias("anchor_name"),
        F.coalesce(number(2), F.lit(0).cast("decimal(20,5)")).alias("target"),
        F.coalesce(number(3), F.lit(0).cast("decimal(20,5)")).alias("target_final"),
    )


def sheet_manual_owners(grid: DataFrame) -> DataFrame:
    """Hand-entered BD per day and item; the first row per (day, item) wins."""
    rows = sheet_data_rows(grid, "sheets/manual_owners.xlsx", "owners", 1).select(
        "row_no",
        serial_to_date(cell(0)).alias("order_date"),
        cell(1).alias("item_id"),
        cell(2).alias("item_title"),
        cell(3).alias("bd_name"),
    )
    w = Window.partitionBy("order_date", "item_id").orderBy("row_no")
    return (rows.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
            .drop("__rn", "row_no"))


def sheet_tenures(grid: DataFrame) -> DataFrame:
    """Clip roster: account tenures (editor, network or shared); a blank end is open."""
    rows = sheet_data_rows(grid, "sheets/tenures.xlsx", "tenures", 1)
    return rows.select(
        cell(0).alias("account_id"),
        cell(1).alias("kind"),
        serial_to_timestamp(cell(2)).alias("start_time"),
        serial_to_timestamp(cell(3)).alias("end_time"),
    )


def sheet_rate_overrides(grid: DataFrame) -> DataFrame:
    """Company commission rate overriding an account's default on one day."""
    rows = sheet_data_rows(grid, "sheets/rate_overrides.xlsx", "overrides", 1)
    return rows.select(
        "row_no",
        F.try_to_date(F.trim(text(0)), "yyyy-MM-dd").alias("order_date"),
        F.trim(cell(1)).alias("account_id"),
        number(2, "decimal(9,6)").alias("organization_commission_rate"),
    )


def sheet_categories(grid: DataFrame) -> DataFrame:
    """Category id, name and '>' path."""
    rows = sheet_data_rows(grid, "sheets/categories.xlsx", "categories", 1)
    return rows.select(cell(0).alias("category_id"), cell(1).alias("category_name"),
                       cell(2).alias("category_path"))


def sheet_deny_reasons(grid: DataFrame) -> DataFrame:
    """Review rejection reasons with type and severity level 1 to 4."""
    rows = sheet_data_rows(grid, "sheets/deny_reasons.xlsx", "reasons", 1)
    return rows.select(F.trim(cell(0)).alias("reason_id"), cell(1).alias("code"),
                       cell(2).alias("name"), cell(3).alias("type"),
                       number(4, "int").alias("level"))


def sheet_campaign_tiers(grid: DataFrame) -> DataFrame:
    """Campaigns whose outside promoters count as clip tier B or C."""
    rows = sheet_data_rows(grid, "sheets/campaign_tiers.xlsx", "tiers", 1)
    return rows.select(F.trim(cell(0)).alias("activity_id"), F.trim(cell(1)).alias("tier"))


def sheet_account_labels(grid: DataFrame) -> DataFrame:
    """Owner and label of clip accounts."""
    rows = sheet_data_rows(grid, "sheets/account_labels.xlsx", "labels", 1)
    return rows.select(F.trim(cell(0)).alias("account_id"), text(1).alias("label"),
                       text(2).alias("owner"))


def sheet_bd_targets(grid: DataFrame) -> DataFrame:
    """Monthly BD targets in yuan."""
    rows = sheet_data_rows(grid, "sheets/bd_targets.xlsx", "bd", 1)
    return rows.select(cell(0).alias("month"), cell(1).alias("bd_name"),
                       F.coalesce(number(2), F.lit(0).cast("decimal(20,5)")).alias("target"))


def sheet_bd_teams(grid: DataFrame) -> DataFrame:
    """BD roster by team."""
    rows = sheet_data_rows(grid, "sheets/bd_teams.xlsx", "teams", 1)
    return rows.select(cell(0).alias("team"), cell(1).alias("bd_name"))


def sheet_exclusions(grid: DataFrame, kind: str) -> DataFrame:
    """Excluded ids: ``orders`` (o_id) or ``items`` (item_id)."""
    rows = sheet_data_rows(grid, "sheets/exclusions.xlsx", kind, 1)
    name = "o_id" if kind == "orders" else "item_id"
    return rows.select(F.trim(cell(0)).alias(name))


def sheet_event_calendar(grid: DataFrame) -> DataFrame:
    """Event days per account; repeated rows stay repeated."""
    rows = sheet_data_rows(grid, "sheets/event_calendar.xlsx", "events", 1)
    return rows.select("row_no", F.try_to_date(F.trim(text(0)), "yyyy-MM-dd").alias("live_date"),
                       F.trim(cell(1)).alias("account_id"))


def sheet_offline_sales(grid: DataFrame) -> DataFrame:
    """Offline final GMV per day and anchor name."""
    rows = sheet_data_rows(grid, "sheets/offline_sales.xlsx", "offline", 1)
    return rows.select(F.try_to_date(F.trim(text(0)), "yyyy-MM-dd").alias("live_date"),
                       cell(1).alias("anchor_name"), number(2).alias("final_gmv"))


def sheet_ad_spend(grid: DataFrame) -> DataFrame:
    """Daily ad spend and the GMV attributed to ads."""
    rows = sheet_data_rows(grid, "sheets/ad_spend.xlsx", "spend", 1)
    return rows.select(F.try_to_date(F.trim(text(0)), "yyyy-MM-dd").alias("date"),
                       number(1).alias("spend"), number(2).alias("ad_gmv"))


def sheet_rebates(grid: DataFrame) -> DataFrame:
    """Monthly ad rebates."""
    rows = sheet_data_rows(grid, "sheets/ad_spend.xlsx", "rebates", 1)
    return rows.select(cell(0).alias("month"), number(1).alias("rebate"))


LIVE_PLAN_CREW = ("hosts", "assistants", "operators", "controllers", "camera", "support")


def sheet_live_plans(grid: DataFrame) -> DataFrame:
    """Planned live sessions with six crew id lists."""
    rows = sheet_data_rows(grid, "sheets/live_plans.xlsx", "plans", 1)
    crew = [cell(6 + i).alias(f"{name}_ids") for i, name in enumerate(LIVE_PLAN_CREW)]
    return rows.select(
        "row_no",
        F.try_to_date(F.trim(text(0)), "yyyy-MM-dd").alias("live_date"),
        cell(1).alias("live_name"),
        F.trim(cell(2)).alias("account_id"),
        parse_local(cell(3)).alias("start_time"),
        parse_local(cell(4)).alias("end_time"),
        F.trim(cell(5)).alias("status"),
        *crew,
    )


# Export drops: drops/<kind>/<account_id>/<yyyy-mm-dd>/<file>.

def drop_files(grid: DataFrame, kinds=EXPORT_KINDS) -> DataFrame:
    """Grid rows of export drops with kind, account and date folder from the path."""
    parts = F.split(F.col("file_path"), "/")
    g = grid.where(F.col("file_path").startswith(DROP_ROOT))
    g = g.withColumns({
        "export_kind": F.get(parts, 1),
        "account_id": F.get(parts, 2),
        "drop_day": F.get(parts, 3),
        "file_name": F.get(parts, 4),
    })
    return g.where(F.col("export_kind").isin(*kinds))


def with_header_positions(drops: DataFrame) -> DataFrame:
    """Data rows of each file with a ``header name -> position`` map from its row 0."""
    headers = drops.where(F.col("row_no") == 0).select(
        "file_path", "sheet",
        F.map_from_arrays(F.col("cells"), F.sequence(F.lit(0), F.size("cells") - 1)).alias("__pos"))
    data = drops.where(F.col("row_no") > 0)
    return data.join(headers, ["file_path", "sheet"], "inner")


def by_header(name: str) -> Column:
    """Cell under header ``name`` with '' and '-' as NULL; NULL if the file has no such header."""
    c = F.get(F.col("cells"), F.try_element_at(F.col("__pos"), F.lit(name)))
    return F.when(c.isin(*MISSING), None).otherwise(c)


EXPORT_COLUMNS = ["export_kind", "o_id", "account_id", "author_id", "author_name", "network_id", "item_id",
                  "amount", "order_create_time", "file_path"]
EXPORT_ORDER = ["drop_day", "file_name", "file_path", "row_no"]


def typed_exports(grid: DataFrame) -> DataFrame:
    """Typed rows of the commission, remix and network exports, with the columns that order drops."""
    rows = with_header_positions(drop_files(grid))
    amount = F.when(F.col("export_kind") == "commission", by_header("Estimated Income")) \
        .when(F.col("export_kind") == "network", by_header("Settlement Amount"))
    return rows.select(
        "export_kind",
        F.trim(by_header("Order ID")).alias("o_id"),
        "account_id",
        by_header("Author ID").alias("author_id"),
        by_header("Author Name").alias("author_name"),
        by_header("Network ID").alias("network_id"),
        by_header("Item ID").alias("item_id"),
        F.trim(amount).try_cast("decimal(20,5)").alias("amount"),
        parse_local(by_header("Order Created")).alias("order_create_time"),
        "file_path", "drop_day", "file_name", "row_no",
    )


def export_order_ids(grid: DataFrame, kinds=("remix", "commission")) -> DataFrame:
    """Distinct order ids named in the given export kinds (no per-order dedupe needed for set tests)."""
    rows = with_header_positions(drop_files(grid, kinds))
    return rows.select(F.trim(by_header("Order ID")).alias("o_id")).where(F.col("o_id").isNotNull()).distinct()


def latest_exports(typed: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per (kind, o_id): greatest date folder, then file name, then path, then row wins."""
    w = Window.partitionBy("export_kind", "o_id").orderBy(*[F.col(c).desc() for c in EXPORT_ORDER])
    out = typed.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
    return out if keep_order else out.select(*EXPORT_COLUMNS)


def conform_exports(grid: DataFrame) -> DataFrame:
    """Typed rows of the commission, remix and network exports, one per (kind, o_id).

    A later drop of the same order replaces the earlier one: greatest date
    folder, then file name, then row.
    """
    return latest_exports(typed_exports(grid))


def live_records(grid: DataFrame) -> DataFrame:
    """Broadcast records per account and start; a later file replaces an earlier one."""
    rows = with_header_positions(drop_files(grid, ("live",)))
    typed = rows.select(
        "account_id",
        parse_local(by_header("Start Time")).alias("start_time"),
        parse_local(by_header("End Time")).alias("end_time"),
        F.trim(by_header("Viewers")).try_cast("bigint").alias("viewers"),
        "file_path", "row_no",
    ).where(F.col("start_time").isNotNull())
    w = Window.partitionBy("account_id", "start_time").orderBy(F.col("file_path").desc(),
                                                               F.col("row_no").desc())
    return (typed.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
            .select("account_id", "start_time", "end_time", "viewers"))
