"""DuckDB SQL fragments for the cleaning rules, used to build the tests' reference queries."""

from blotter.functions.codes import DESCENTS
from blotter.schema import SOURCE_COLUMNS

SOURCE = ", ".join(SOURCE_COLUMNS)
INCIDENTS_CTE = f"incident AS (SELECT DISTINCT {SOURCE} FROM staged_reports)"

DELAY_DAYS = "(date_rptd - date_occ)::INT"
MONTH = "date_trunc('month', date_occ)::DATE"
WEEK = "date_trunc('week', date_occ)::DATE"
_HHMM = "(CASE WHEN regexp_full_match(time_occ, '[0-9]{1,4}') THEN TRY_CAST(time_occ AS INT) END)"
MINUTE_OF_DAY = f"""(CASE WHEN {_HHMM} < 2400 AND {_HHMM} % 100 < 60
              THEN {_HHMM} // 100 * 60 + {_HHMM} % 100 END)"""
HOUR_OF_DAY = f"({MINUTE_OF_DAY} // 60)"

AGE_GROUP = """CASE WHEN vict_age BETWEEN 1 AND 12 THEN 'Child'
                    WHEN vict_age BETWEEN 13 AND 17 THEN 'Teenager'
                    WHEN vict_age BETWEEN 18 AND 64 THEN 'Adult'
                    WHEN vict_age >= 65 THEN 'Old' ELSE 'Unknown' END"""
GENDER = """CASE WHEN vict_sex = 'M' THEN 'Male' WHEN vict_sex = 'F' THEN 'Female'
                 WHEN vict_sex IN ('X', 'H', '-') THEN 'Unknown'
                 ELSE coalesce(vict_sex, 'Data Missing') END"""
_ETL_GENDER = """CASE WHEN vict_sex = 'M' THEN 'Male' WHEN vict_sex = 'F' THEN 'Female'
                      WHEN vict_sex IN ('X', 'H') THEN 'Unknown'
                      ELSE coalesce(vict_sex, 'Unknown') END"""
_DESCENT_CASES = " ".join(
    f"WHEN '{code}' THEN '{label}'" for code, label in DESCENTS.items()
)
DESCENT = f"CASE vict_descent {_DESCENT_CASES} ELSE coalesce(vict_descent, 'Data Missing') END"
DELAY_CATEGORY = f"""CASE WHEN {DELAY_DAYS} = 0 THEN 'Same day' WHEN {DELAY_DAYS} = 1 THEN '1 day'
                          WHEN {DELAY_DAYS} = 2 THEN '2 days'
                          WHEN {DELAY_DAYS} BETWEEN 3 AND 7 THEN '3-7 days'
                          WHEN {DELAY_DAYS} BETWEEN 8 AND 30 THEN '8-30 days'
                          WHEN {DELAY_DAYS} BETWEEN 31 AND 365 THEN '1 month-1 year'
                          WHEN {DELAY_DAYS} > 365 THEN 'More than 1 year' END"""
_ETL_DELAY_CATEGORY = f"""CASE WHEN {DELAY_DAYS} = -1 THEN 'Same day' WHEN {DELAY_DAYS} = 0 THEN '1 day'
                               WHEN {DELAY_DAYS} = 1 THEN '2 days'
                               WHEN {DELAY_DAYS} BETWEEN 2 AND 6 THEN '3-7 days'
                               WHEN {DELAY_DAYS} BETWEEN 7 AND 29 THEN '8-30 days'
                               WHEN {DELAY_DAYS} BETWEEN 30 AND 364 THEN '1 month-1 year'
                               ELSE 'More than 1 year' END"""


def filled(column: str) -> str:
    """Return SQL that replaces nulls with 'Data Missing'."""
    return f"coalesce({column}, 'Data Missing')"


def clean_coordinate(column: str) -> str:
    """Return SQL that replaces zero and NaN coordinates with null."""
    return f"(CASE WHEN {column} <> 0 AND NOT isnan({column}) THEN {column} END)"


def _capitalise_and_join(tokens: str, separator: str) -> str:
    capitalised = f"list_transform({tokens}, lambda part: upper(part[1]) || part[2:])"
    return f"coalesce(array_to_string({capitalised}, '{separator}'), if({tokens} IS NULL, NULL, ''))"


def word_title(text: str) -> str:
    """Return SQL that title-cases each space-separated word (ETL rules)."""
    return _capitalise_and_join(f"string_split(lower(trim({text}, ' ')), ' ')", " ")


def letter_title(text: str) -> str:
    """Return SQL that title-cases each sequence of letters (analysis rules)."""
    trimmed = rf"regexp_replace({text}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"
    return _capitalise_and_join(
        rf"regexp_extract_all(lower({trimmed}), '\pL+|\PL+')", ""
    )


def clean_description(text: str, title_fn=letter_title) -> str:
    """Return SQL that cleans an offence or weapon description."""
    return title_fn(rf"replace(regexp_replace({text}, '\(.*?\)', '', 'gs'), ',', '-')")


def clean_premises(title_fn=letter_title) -> str:
    """Return SQL that cleans the premises description."""
    return f"replace({title_fn(filled('premis_desc'))}, '*', '')"


def clean_address(text: str = "location", title_fn=letter_title) -> str:
    """Return SQL that cleans a street address."""
    return f"regexp_replace({title_fn(text)}, ' +', ' ', 'g')"


def cleaned_column_exprs(etl: bool) -> dict[str, str]:
    """Map each cleaned column to its SQL, using the ETL rules if ``etl`` or else analysis rules."""
    title_fn, fill_fn = (word_title, str) if etl else (letter_title, filled)
    slot = f"least(11, ({MINUTE_OF_DAY} + {24 if etl else 0}) // 120)"
    return {
        "dr_no": fill_fn("dr_no"),
        "date_reported": "date_rptd",
        "date_occurred": "date_occ",
        "time_occurred": f"printf('%02d:%02d', {HOUR_OF_DAY}, {MINUTE_OF_DAY} % 60)",
        "area_code": fill_fn("area"),
        "area_name": fill_fn("area_name"),
        "rpt_dist_no": fill_fn("rpt_dist_no"),
        "part_1_2": "part_1_2",
        "crime_code": "crm_cd",
        "crime_description": clean_description(fill_fn("crm_cd_desc"), title_fn),
        "modus_operandi": filled("mocodes"),
        "victim_age": "vict_age",
        "victim_gender": _ETL_GENDER if etl else GENDER,
        "victim_descent": DESCENT,
        "crime_location": clean_premises(title_fn),
        "case_status": fill_fn("status_desc"),
        "latitude": clean_coordinate("lat"),
        "longitude": clean_coordinate("lon"),
        "weapon_description": clean_description(filled("weapon_desc"), title_fn),
        "cross_street": filled("cross_street"),
        "street_address": clean_address(fill_fn("location"), title_fn),
        "age_group": AGE_GROUP,
        "delay": DELAY_DAYS,
        "delay_category": _ETL_DELAY_CATEGORY if etl else DELAY_CATEGORY,
        "week_period": WEEK,
        "month_period": MONTH,
        "time_slot": f"if({MINUTE_OF_DAY} IS NULL, NULL, concat(2 * {slot}, '-', 2 * {slot} + 2))",
    }


def _select_list(columns: dict[str, str]) -> str:
    return ",\n".join(f"{expression} AS {name}" for name, expression in columns.items())


OFFENCE = clean_description(filled("crm_cd_desc"))
ETL_CLEANED = _select_list(cleaned_column_exprs(etl=True))
ANALYSIS_CLEANED = _select_list(cleaned_column_exprs(etl=False))
