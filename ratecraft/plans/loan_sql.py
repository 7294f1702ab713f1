"""Expected-result SQL for the loan analysis, written by hand for DuckDB.

Each constant states in plain SQL what the job of the same name in
:mod:`ratecraft.plans.loans` returns, over views named ``applications``,
``column_roles`` and ``band_rules``. The tests run them in DuckDB and compare
with the Spark jobs. Column lists and band edges are spelled out here on
purpose, independently of the spec the jobs build from the tables.

DuckDB differs from Spark in a few places, handled here: a mode is picked with
ORDER BY count DESC, value; the median is quantile_disc over values with NaN
turned into NULL; days become years with trunc; percentages are rounded from
the shortest decimal text of the double, which is what Spark's round does.
"""

# Rows equal in every column kept once.
UNIQUE_ROWS = "SELECT DISTINCT * FROM applications"


def _pct(count: str) -> str:
    return (
        f"CAST(round(CAST(CAST(({count} / count(*)) * 100 AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"
    )


def _mode(c: str) -> str:
    return (
        f"(SELECT {c} FROM unique_rows WHERE {c} IS NOT NULL GROUP BY {c} "
        f"ORDER BY count(*) DESC, {c} LIMIT 1) AS {c}"
    )


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# The fitted fills: modes of the ten categorical columns, exact lower medians of the twelve numeric.
FITS = "SELECT " + ",\n  ".join(
    [
        _mode("NAME_CONTRACT_TYPE"),
        _mode("CODE_GENDER"),
        _mode("FLAG_OWN_CAR"),
        _mode("FLAG_OWN_REALTY"),
        _mode("NAME_TYPE_SUITE"),
        _mode("NAME_INCOME_TYPE"),
        _mode("NAME_EDUCATION_TYPE"),
        _mode("NAME_FAMILY_STATUS"),
        _mode("NAME_HOUSING_TYPE"),
        _mode("OCCUPATION_TYPE"),
        "(SELECT quantile_disc(CNT_CHILDREN, 0.5) FROM unique_rows) AS CNT_CHILDREN",
        f"(SELECT quantile_disc({_nn('AMT_INCOME_TOTAL')}, 0.5) FROM unique_rows) AS AMT_INCOME_TOTAL",
        f"(SELECT quantile_disc({_nn('AMT_CREDIT')}, 0.5) FROM unique_rows) AS AMT_CREDIT",
        f"(SELECT quantile_disc({_nn('AMT_ANNUITY')}, 0.5) FROM unique_rows) AS AMT_ANNUITY",
        f"(SELECT quantile_disc({_nn('AMT_GOODS_PRICE')}, 0.5) FROM unique_rows) AS AMT_GOODS_PRICE",
        "(SELECT quantile_disc(DAYS_BIRTH, 0.5) FROM unique_rows) AS DAYS_BIRTH",
        "(SELECT quantile_disc(DAYS_EMPLOYED, 0.5) FROM unique_rows) AS DAYS_EMPLOYED",
        "(SELECT quantile_disc(CNT_FAM_MEMBERS, 0.5) FROM unique_rows) AS CNT_FAM_MEMBERS",
        "(SELECT quantile_disc(REGION_RATING_CLIENT, 0.5) FROM unique_rows) AS REGION_RATING_CLIENT",
        f"(SELECT quantile_disc({_nn('EXT_SOURCE_1')}, 0.5) FROM unique_rows) AS EXT_SOURCE_1",
        f"(SELECT quantile_disc({_nn('EXT_SOURCE_2')}, 0.5) FROM unique_rows) AS EXT_SOURCE_2",
        f"(SELECT quantile_disc({_nn('EXT_SOURCE_3')}, 0.5) FROM unique_rows) AS EXT_SOURCE_3",
    ]
)


def _fill_text(c: str) -> str:
    return f"coalesce(u.{c}, f.{c}) AS {c}"


def _fill_int(c: str) -> str:
    return f"CAST(coalesce(u.{c}, f.{c}) AS INTEGER) AS {c}"


def _fill_double(c: str) -> str:
    return f"CASE WHEN f.{c} IS NULL THEN u.{c} ELSE coalesce({_nn('u.' + c)}, f.{c}) END AS {c}"


# Deduplicated rows with categorical gaps filled by the mode and numeric gaps by the lower median.
CLEANED = (
    "SELECT u.SK_ID_CURR, u.TARGET, "
    + ", ".join(
        [
            _fill_text("NAME_CONTRACT_TYPE"),
            _fill_text("CODE_GENDER"),
            _fill_text("FLAG_OWN_CAR"),
            _fill_text("FLAG_OWN_REALTY"),
            _fill_int("CNT_CHILDREN"),
            _fill_double("AMT_INCOME_TOTAL"),
            _fill_double("AMT_CREDIT"),
            _fill_double("AMT_ANNUITY"),
            _fill_double("AMT_GOODS_PRICE"),
            _fill_text("NAME_TYPE_SUITE"),
            _fill_text("NAME_INCOME_TYPE"),
            _fill_text("NAME_EDUCATION_TYPE"),
            _fill_text("NAME_FAMILY_STATUS"),
            _fill_text("NAME_HOUSING_TYPE"),
            _fill_int("DAYS_BIRTH"),
            _fill_int("DAYS_EMPLOYED"),
            _fill_text("OCCUPATION_TYPE"),
            _fill_int("CNT_FAM_MEMBERS"),
            _fill_int("REGION_RATING_CLIENT"),
            _fill_double("EXT_SOURCE_1"),
            _fill_double("EXT_SOURCE_2"),
            _fill_double("EXT_SOURCE_3"),
        ]
    )
    + " FROM unique_rows u, fits f"
)

BANDS = {
    "income_category": "AMT_INCOME_TOTAL",
    "credit_category": "AMT_CREDIT",
    "annuity_range": "AMT_ANNUITY",
    "goods_price_category": "AMT_GOODS_PRICE",
    "age_group": "AGE_YEARS",
    "employment_category": "YEARS_EMPLOYED",
}


def _band(name: str, column: str) -> str:
    """The label of the first of a band's rules whose bounds hold the value; the last takes the rest."""
    return f"""(
  SELECT arg_min(label, rule_order) FROM band_rules
  WHERE band_name = '{name}' AND (is_fallback OR {column} IS NOT NULL
    AND (lower IS NULL OR {column} > lower OR lower_closed AND {column} = lower)
    AND (upper IS NULL OR {column} < upper OR upper_closed AND {column} = upper))
) AS {name}"""


# Cleaned rows plus derived whole years and the six bands, as the report reads them.
ANALYSED = f"""
SELECT *, {", ".join(_band(*band) for band in BANDS.items())}
FROM (
  SELECT *, CAST(trunc(DAYS_BIRTH / -365) AS INTEGER) AS AGE_YEARS,
            CAST(trunc(DAYS_EMPLOYED / -365) AS INTEGER) AS YEARS_EMPLOYED
  FROM cleaned
)
"""

WITH_CLEANED = (
    f"WITH unique_rows AS ({UNIQUE_ROWS}), fits AS ({FITS}), cleaned AS ({CLEANED}), "
    f"analysed AS ({ANALYSED}) "
)

MEASURES = (
    "count(*) FILTER (WHERE TARGET = 0) AS target_0_count, "
    "count(*) FILTER (WHERE TARGET = 1) AS target_1_count, "
    "count(*) AS total_count, "
    f"{_pct('count(*) FILTER (WHERE TARGET = 0)')} AS target_0_percentage, "
    f"{_pct('count(*) FILTER (WHERE TARGET = 1)')} AS target_1_percentage"
)


def _rate_by(key: str) -> str:
    return f"{WITH_CLEANED} SELECT {key}, {MEASURES} FROM analysed GROUP BY {key}"


RATE_BY_CONTRACT_TYPE = _rate_by("NAME_CONTRACT_TYPE")
RATE_BY_GENDER = _rate_by("CODE_GENDER")
RATE_BY_CAR = _rate_by("FLAG_OWN_CAR")
RATE_BY_CHILDREN = _rate_by("CNT_CHILDREN")
RATE_BY_REALTY = _rate_by("FLAG_OWN_REALTY")
RATE_BY_SUITE = _rate_by("NAME_TYPE_SUITE")
RATE_BY_INCOME_TYPE = _rate_by("NAME_INCOME_TYPE")
RATE_BY_EDUCATION = _rate_by("NAME_EDUCATION_TYPE")
RATE_BY_FAMILY_STATUS = _rate_by("NAME_FAMILY_STATUS")
RATE_BY_HOUSING = _rate_by("NAME_HOUSING_TYPE")
RATE_BY_OCCUPATION = _rate_by("OCCUPATION_TYPE")
RATE_BY_FAMILY_SIZE = _rate_by("CNT_FAM_MEMBERS")
RATE_BY_REGION_RATING = _rate_by("REGION_RATING_CLIENT")
RATE_BY_INCOME_BAND = _rate_by("income_category")
RATE_BY_CREDIT_BAND = _rate_by("credit_category")
RATE_BY_ANNUITY_BAND = _rate_by("annuity_range")
RATE_BY_GOODS_PRICE_BAND = _rate_by("goods_price_category")
RATE_BY_AGE_BAND = _rate_by("age_group")
RATE_BY_TENURE_BAND = _rate_by("employment_category")
RATE_BY_REGION_AND_AGE_BAND = (
    f"{WITH_CLEANED} SELECT REGION_RATING_CLIENT, age_group, {MEASURES} "
    "FROM analysed GROUP BY REGION_RATING_CLIENT, age_group"
)

FULL_REPORT = (
    WITH_CLEANED
    + " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, {MEASURES} FROM analysed GROUP BY {d}"
        for d in (
            "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_TYPE_SUITE",
            "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
            "OCCUPATION_TYPE", "CNT_CHILDREN", "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT",
            "income_category", "credit_category", "annuity_range", "goods_price_category",
            "age_group", "employment_category",
        )
    )
)

CLEAN_TABLE = f"{WITH_CLEANED} SELECT * FROM cleaned"
VIEW_REPLACE = f"{WITH_CLEANED} SELECT * EXCLUDE (income_category, credit_category, annuity_range, goods_price_category, age_group, employment_category) FROM analysed"
SQL_OVER_VIEW = RATE_BY_CONTRACT_TYPE
AGE_YEARS = f"{WITH_CLEANED} SELECT SK_ID_CURR, DAYS_BIRTH, AGE_YEARS FROM analysed"
YEARS_EMPLOYED = f"{WITH_CLEANED} SELECT SK_ID_CURR, DAYS_EMPLOYED, YEARS_EMPLOYED FROM analysed"
ASSIGN_BANDS = (
    f"{WITH_CLEANED} SELECT SK_ID_CURR, income_category, credit_category, annuity_range, "
    "goods_price_category, age_group, employment_category FROM analysed"
)
RANGE_INCOME = f"{WITH_CLEANED} SELECT min(AMT_INCOME_TOTAL) AS min_income, max(AMT_INCOME_TOTAL) AS max_income FROM analysed"
RANGE_CREDIT = f"{WITH_CLEANED} SELECT min(AMT_CREDIT) AS min_credit, max(AMT_CREDIT) AS max_credit FROM analysed"
RANGE_ANNUITY = f"{WITH_CLEANED} SELECT min(AMT_ANNUITY) AS min_annuity, max(AMT_ANNUITY) AS max_annuity FROM analysed"
RANGE_GOODS_PRICE = (
    f"{WITH_CLEANED} SELECT min(AMT_GOODS_PRICE) AS min_goods_price, max(AMT_GOODS_PRICE) AS max_goods_price FROM analysed"
)
RANGE_AGE = f"{WITH_CLEANED} SELECT min(AGE_YEARS) AS min_age, max(AGE_YEARS) AS max_age FROM analysed"
RANGE_YEARS_EMPLOYED = (
    f"{WITH_CLEANED} SELECT min(YEARS_EMPLOYED) AS min_years_employed, "
    "max(YEARS_EMPLOYED) AS max_years_employed FROM analysed"
)
ALL_RANGES = (
    f"{WITH_CLEANED} SELECT min(AMT_INCOME_TOTAL) AS min_income, max(AMT_INCOME_TOTAL) AS max_income, "
    "min(AMT_CREDIT) AS min_credit, max(AMT_CREDIT) AS max_credit, "
    "min(AMT_ANNUITY) AS min_annuity, max(AMT_ANNUITY) AS max_annuity, "
    "min(AMT_GOODS_PRICE) AS min_goods_price, max(AMT_GOODS_PRICE) AS max_goods_price, "
    "min(AGE_YEARS) AS min_age, max(AGE_YEARS) AS max_age, "
    "min(YEARS_EMPLOYED) AS min_years_employed, max(YEARS_EMPLOYED) AS max_years_employed FROM analysed"
)
NULL_COUNTS_AFTER_IMPUTE = (
    f"{WITH_CLEANED} SELECT "
    + ", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL) AS {c}"
        for c in (
            "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_TYPE_SUITE",
            "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
            "OCCUPATION_TYPE", "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY",
            "AMT_GOODS_PRICE", "DAYS_BIRTH", "DAYS_EMPLOYED", "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT",
            "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
        )
    )
    + " FROM cleaned"
)
NULL_COUNTS = NULL_COUNTS_AFTER_IMPUTE.replace(" FROM cleaned", " FROM unique_rows")

OUTCOME_SERIES = (
    f"{WITH_CLEANED} SELECT NAME_CONTRACT_TYPE, 'No Default' AS series, count(*) FILTER (WHERE TARGET = 0) AS row_count "
    "FROM analysed GROUP BY NAME_CONTRACT_TYPE UNION ALL "
    "SELECT NAME_CONTRACT_TYPE, 'Default' AS series, count(*) FILTER (WHERE TARGET = 1) AS row_count "
    "FROM analysed GROUP BY NAME_CONTRACT_TYPE"
)
STACKED_SEGMENTS = (
    f"{WITH_CLEANED} SELECT *, target_0_count / 2 AS mid_0, target_0_count + target_1_count / 2 AS mid_1 "
    f"FROM (SELECT CODE_GENDER, {MEASURES} FROM analysed GROUP BY CODE_GENDER)"
)
DEFAULT_SHARE = (
    f"{WITH_CLEANED} SELECT l.car_label, coalesce(d.defaults, 0) AS defaults, "
    "CASE WHEN sum(coalesce(d.defaults, 0)) OVER () = 0 THEN NULL ELSE "
    "CAST(round(CAST(CAST(100.0 * coalesce(d.defaults, 0) / sum(coalesce(d.defaults, 0)) OVER () AS VARCHAR) "
    "AS DECIMAL(38,20)), 1) AS DOUBLE) END AS share_percentage "
    "FROM (VALUES ('Y', 'With Car'), ('N', 'Without Car')) AS l(flag, car_label) "
    "LEFT JOIN (SELECT FLAG_OWN_CAR, count(*) FILTER (WHERE TARGET = 1) AS defaults FROM analysed "
    "GROUP BY FLAG_OWN_CAR) d ON d.FLAG_OWN_CAR = l.flag"
)
NORMALIZED_STACK = (
    f"{WITH_CLEANED} SELECT CNT_CHILDREN, target_0_count, target_1_count, "
    "CASE WHEN target_0_count + target_1_count = 0 THEN NULL ELSE 100.0 * target_0_count / (target_0_count + target_1_count) END AS pct_no_default, "
    "CASE WHEN target_0_count + target_1_count = 0 THEN NULL ELSE 100.0 * target_1_count / (target_0_count + target_1_count) END AS pct_default "
    "FROM (SELECT CNT_CHILDREN, count(*) FILTER (WHERE TARGET = 0) AS target_0_count, "
    "count(*) FILTER (WHERE TARGET = 1) AS target_1_count FROM analysed GROUP BY CNT_CHILDREN)"
)

# ---------------------------------------------------------------- raw-table profiles

ROW_COUNT = "SELECT count(*) AS row_count FROM applications"
DISTINCT_ROW_COUNT = f"SELECT count(*) AS distinct_rows FROM ({UNIQUE_ROWS})"
DUPLICATE_AUDIT = (
    f"SELECT t.n AS total_rows, d.n AS distinct_rows, t.n - d.n AS duplicate_rows FROM "
    f"(SELECT count(*) AS n FROM applications) t, (SELECT count(*) AS n FROM ({UNIQUE_ROWS})) d"
)
DROP_DUPLICATES = UNIQUE_ROWS
VALUE_COUNTS = (
    f"WITH unique_rows AS ({UNIQUE_ROWS}) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM unique_rows GROUP BY {c}"
        for c in (
            "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_TYPE_SUITE",
            "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
            "OCCUPATION_TYPE",
        )
    )
)
TOP_VALUES = (
    f"SELECT column_name, CAST(value_rank AS INTEGER) AS value_rank, value, row_count FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value ASC NULLS LAST) "
    f"AS value_rank FROM ({VALUE_COUNTS})) WHERE value_rank <= 3"
)
COLUMN_MODES = (
    "SELECT n.column_name, m.value AS mode_value, coalesce(m.row_count, 0) AS mode_count FROM (VALUES "
    "('NAME_CONTRACT_TYPE'), ('CODE_GENDER'), ('FLAG_OWN_CAR'), ('FLAG_OWN_REALTY'), ('NAME_TYPE_SUITE'), "
    "('NAME_INCOME_TYPE'), ('NAME_EDUCATION_TYPE'), ('NAME_FAMILY_STATUS'), ('NAME_HOUSING_TYPE'), "
    "('OCCUPATION_TYPE')) AS n(column_name) LEFT JOIN (SELECT column_name, value, row_count FROM ("
    "SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) AS rn "
    f"FROM ({VALUE_COUNTS}) WHERE value IS NOT NULL) WHERE rn = 1) m USING (column_name)"
)


def _median_row(c: str, double: bool) -> str:
    x = _nn(c) if double else f"CAST({c} AS DOUBLE)"
    return (
        f"SELECT '{c}' AS column_name, CAST(quantile_disc({x}, 0.5) AS DOUBLE) AS median_value, "
        f"count({x}) AS value_count FROM unique_rows"
    )


COLUMN_MEDIANS = f"WITH unique_rows AS ({UNIQUE_ROWS}) " + " UNION ALL ".join(
    _median_row(c, d)
    for c, d in (
        ("CNT_CHILDREN", False), ("AMT_INCOME_TOTAL", True), ("AMT_CREDIT", True), ("AMT_ANNUITY", True),
        ("AMT_GOODS_PRICE", True), ("DAYS_BIRTH", False), ("DAYS_EMPLOYED", False),
        ("CNT_FAM_MEMBERS", False), ("REGION_RATING_CLIENT", False), ("EXT_SOURCE_1", True),
        ("EXT_SOURCE_2", True), ("EXT_SOURCE_3", True),
    )
)

SCHEMA_PROFILE = (
    "SELECT CAST(position AS INTEGER) AS position, column_name, data_type, non_null_count FROM ("
    + " UNION ALL ".join(
        f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null_count FROM applications"
        for i, (c, t) in enumerate(
            [
                ("SK_ID_CURR", "int"), ("TARGET", "int"), ("NAME_CONTRACT_TYPE", "string"),
                ("CODE_GENDER", "string"), ("FLAG_OWN_CAR", "string"), ("FLAG_OWN_REALTY", "string"),
                ("CNT_CHILDREN", "int"), ("AMT_INCOME_TOTAL", "double"), ("AMT_CREDIT", "double"),
                ("AMT_ANNUITY", "double"), ("AMT_GOODS_PRICE", "double"), ("NAME_TYPE_SUITE", "string"),
                ("NAME_INCOME_TYPE", "string"), ("NAME_EDUCATION_TYPE", "string"),
                ("NAME_FAMILY_STATUS", "string"), ("NAME_HOUSING_TYPE", "string"), ("DAYS_BIRTH", "int"),
                ("DAYS_EMPLOYED", "int"), ("OCCUPATION_TYPE", "string"), ("CNT_FAM_MEMBERS", "int"),
                ("REGION_RATING_CLIENT", "int"), ("EXT_SOURCE_1", "double"), ("EXT_SOURCE_2", "double"),
                ("EXT_SOURCE_3", "double"),
            ]
        )
    )
    + ")"
)
SCHEMA_CONFORMANCE = (
    "SELECT CAST(coalesce(d.position, a.position) AS INTEGER) AS position, d.column_name AS declared_name, "
    "d.data_type AS declared_type, a.column_name AS actual_name, a.data_type AS actual_type, "
    "coalesce(lower(d.column_name) = lower(a.column_name) AND d.data_type = a.data_type, false) AS conforms "
    f"FROM column_roles d FULL OUTER JOIN ({SCHEMA_PROFILE}) a ON d.position = a.position"
)
PREVIEW_ROWS = (
    "SELECT * FROM applications ORDER BY " + ", ".join(
        f"{c} ASC NULLS FIRST"
        for c in (
            "SK_ID_CURR", "TARGET", "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY",
            "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
            "NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
            "NAME_HOUSING_TYPE", "DAYS_BIRTH", "DAYS_EMPLOYED", "OCCUPATION_TYPE", "CNT_FAM_MEMBERS",
            "REGION_RATING_CLIENT", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3",
        )
    )
    + " LIMIT 20"
)


_COLUMNS = (
    ("SK_ID_CURR", "int"), ("TARGET", "int"), ("NAME_CONTRACT_TYPE", "string"), ("CODE_GENDER", "string"),
    ("FLAG_OWN_CAR", "string"), ("FLAG_OWN_REALTY", "string"), ("CNT_CHILDREN", "int"),
    ("AMT_INCOME_TOTAL", "double"), ("AMT_CREDIT", "double"), ("AMT_ANNUITY", "double"),
    ("AMT_GOODS_PRICE", "double"), ("NAME_TYPE_SUITE", "string"), ("NAME_INCOME_TYPE", "string"),
    ("NAME_EDUCATION_TYPE", "string"), ("NAME_FAMILY_STATUS", "string"), ("NAME_HOUSING_TYPE", "string"),
    ("DAYS_BIRTH", "int"), ("DAYS_EMPLOYED", "int"), ("OCCUPATION_TYPE", "string"), ("CNT_FAM_MEMBERS", "int"),
    ("REGION_RATING_CLIENT", "int"), ("EXT_SOURCE_1", "double"), ("EXT_SOURCE_2", "double"),
    ("EXT_SOURCE_3", "double"),
)


def _summary_row(c: str, t: str) -> str:
    if t == "string":
        return (
            f"SELECT '{c}' AS column_name, count({c}) AS value_count, CAST(NULL AS DOUBLE) AS mean, "
            "CAST(NULL AS DOUBLE) AS stddev, CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, "
            f"min({c}) AS min_text, max({c}) AS max_text FROM applications"
        )
    x = f"CAST({c} AS DOUBLE)"
    return (
        f"SELECT '{c}' AS column_name, count({c}) AS value_count, avg({x}) AS mean, stddev_samp({x}) AS stddev, "
        f"min({x}) AS min_number, max({x}) AS max_number, CAST(NULL AS VARCHAR) AS min_text, "
        f"CAST(NULL AS VARCHAR) AS max_text FROM applications"
    )


# Count, mean, sample stddev, min and max of every raw column, one row per column.
SUMMARY_STATS = " UNION ALL ".join(_summary_row(c, t) for c, t in _COLUMNS)

# Deduplicated rows with only the categorical gaps filled.
IMPUTE_MODE = (
    f"WITH unique_rows AS ({UNIQUE_ROWS}), fits AS ({FITS}) SELECT "
    + ", ".join(f"coalesce(u.{c}, f.{c}) AS {c}" if t == "string" and c not in ("SK_ID_CURR", "TARGET") else f"u.{c}"
                for c, t in _COLUMNS)
    + " FROM unique_rows u, fits f"
)

# Deduplicated rows with only the numeric gaps filled.
IMPUTE_MEDIAN = (
    f"WITH unique_rows AS ({UNIQUE_ROWS}), fits AS ({FITS}) SELECT "
    + ", ".join(
        f"u.{c}" if t == "string" or c in ("SK_ID_CURR", "TARGET")
        else (_fill_int(c) if t == "int" else _fill_double(c))
        for c, t in _COLUMNS
    )
    + " FROM unique_rows u, fits f"
)


# Weight of evidence per report segment and information value per dimension.
SEGMENT_INFORMATION_VALUE = f"""
WITH report AS ({FULL_REPORT}),
parts AS (
  SELECT dimension, value, target_0_count, target_1_count,
         (target_0_count + 0.5) / sum(target_0_count + 0.5) OVER d AS s0,
         (target_1_count + 0.5) / sum(target_1_count + 0.5) OVER d AS s1, ln(s0 / s1) AS woe
  FROM report WINDOW d AS (PARTITION BY dimension)
)
SELECT dimension, value, target_0_count, target_1_count, woe, (s0 - s1) * woe AS iv_part,
       sum((s0 - s1) * woe) OVER (PARTITION BY dimension) AS information_value
FROM parts
"""

# Each report segment's default rate and its lift over the dimension's overall rate.
DEFAULT_RATE_LIFT = f"""
WITH report AS ({FULL_REPORT})
SELECT dimension, value, total_count,
       target_1_count / total_count AS default_rate,
       CASE WHEN sum(target_1_count) OVER d = 0 THEN NULL
            ELSE (target_1_count / total_count) / (sum(target_1_count) OVER d / sum(total_count) OVER d) END AS lift
FROM report WINDOW d AS (PARTITION BY dimension)
"""

# Job name in ratecraft.plans.loans -> the SQL stating its result.
EXPECTED_SQL = {
    "default_rate_lift": DEFAULT_RATE_LIFT,
    "segment_information_value": SEGMENT_INFORMATION_VALUE,
    "summary_stats": SUMMARY_STATS,
    "impute_mode": IMPUTE_MODE,
    "impute_median": IMPUTE_MEDIAN,
    "schema_profile": SCHEMA_PROFILE,
    "row_count": ROW_COUNT,
    "distinct_row_count": DISTINCT_ROW_COUNT,
    "duplicate_audit": DUPLICATE_AUDIT,
    "null_counts": NULL_COUNTS,
    "null_counts_after_impute": NULL_COUNTS_AFTER_IMPUTE,
    "value_counts": VALUE_COUNTS,
    "top_values": TOP_VALUES,
    "preview_rows": PREVIEW_ROWS,
    "schema_conformance": SCHEMA_CONFORMANCE,
    "drop_duplicates": DROP_DUPLICATES,
    "column_modes": COLUMN_MODES,
    "column_medians": COLUMN_MEDIANS,
    "clean_table": CLEAN_TABLE,
    "view_replace": VIEW_REPLACE,
    "sql_over_view": SQL_OVER_VIEW,
    "age_years": AGE_YEARS,
    "years_employed": YEARS_EMPLOYED,
    "assign_bands": ASSIGN_BANDS,
    "range_income": RANGE_INCOME,
    "range_credit": RANGE_CREDIT,
    "range_annuity": RANGE_ANNUITY,
    "range_goods_price": RANGE_GOODS_PRICE,
    "range_age": RANGE_AGE,
    "range_years_employed": RANGE_YEARS_EMPLOYED,
    "all_ranges": ALL_RANGES,
    "rate_by_contract_type": RATE_BY_CONTRACT_TYPE,
    "rate_by_gender": RATE_BY_GENDER,
    "rate_by_car": RATE_BY_CAR,
    "rate_by_children": RATE_BY_CHILDREN,
    "rate_by_realty": RATE_BY_REALTY,
    "rate_by_suite": RATE_BY_SUITE,
    "rate_by_income_type": RATE_BY_INCOME_TYPE,
    "rate_by_education": RATE_BY_EDUCATION,
    "rate_by_family_status": RATE_BY_FAMILY_STATUS,
    "rate_by_housing": RATE_BY_HOUSING,
    "rate_by_occupation": RATE_BY_OCCUPATION,
    "rate_by_family_size": RATE_BY_FAMILY_SIZE,
    "rate_by_region_rating": RATE_BY_REGION_RATING,
    "rate_by_income_band": RATE_BY_INCOME_BAND,
    "rate_by_credit_band": RATE_BY_CREDIT_BAND,
    "rate_by_annuity_band": RATE_BY_ANNUITY_BAND,
    "rate_by_goods_price_band": RATE_BY_GOODS_PRICE_BAND,
    "rate_by_age_band": RATE_BY_AGE_BAND,
    "rate_by_tenure_band": RATE_BY_TENURE_BAND,
    "rate_by_region_and_age_band": RATE_BY_REGION_AND_AGE_BAND,
    "full_report": FULL_REPORT,
    "outcome_series": OUTCOME_SERIES,
    "stacked_segments": STACKED_SEGMENTS,
    "default_share": DEFAULT_SHARE,
    "normalized_stack": NORMALIZED_STACK,
}
