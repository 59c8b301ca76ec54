"""Declared schemas of the raw input tables.

Every reader in the library passes one of these to ``spark.read.schema``, so a
scan never infers types and a column that drifts to another type fails loudly
instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _B, _L, _I = T.StringType(), T.DoubleType(), T.BooleanType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


POSTINGS = _schema(
    ("job_id", _L),
    ("job_title_short", _S),
    ("job_title", _S),
    ("job_location", _S),
    ("job_via", _S),
    ("job_schedule_type", _S),
    ("job_work_from_home", _B),
    ("search_location", _S),
    ("job_posted_date", _S),
    ("job_no_degree_mention", _B),
    ("job_health_insurance", _B),
    ("job_country", _S),
    ("salary_rate", _S),
    ("salary_year_avg", _D),
    ("salary_hour_avg", _D),
    ("company_name", _S),
    ("job_skills", _S),
    ("job_type_skills", _S),
)

WAGE_BENCHMARK = _schema(
    ("row_no", _L),
    ("OCC_CODE", _S),
    ("OCC_TITLE", _S),
    ("O_GROUP", _S),
    ("TOT_EMP", _S),
    ("H_MEAN", _S),
    ("A_MEAN", _S),
    ("A_PCT10", _S),
    ("A_PCT25", _S),
    ("A_MEDIAN", _S),
    ("A_PCT75", _S),
    ("A_PCT90", _S),
)

CURRENCY_RATES = _schema(("currency", _S), ("usd_per_unit", _D))

SURVEY_2025 = _schema(
    ("ResponseId", _L),
    ("MainBranch", _S),
    ("Age", _S),
    ("Employment", _S),
    ("RemoteWork", _S),
    ("EdLevel", _S),
    ("YearsCode", _S),
    ("WorkExp", _D),
    ("DevType", _S),
    ("OrgSize", _S),
    ("Country", _S),
    ("Currency", _S),
    ("CompTotal", _D),
    ("LanguageHaveWorkedWith", _S),
    ("DatabaseHaveWorkedWith", _S),
    ("WebframeHaveWorkedWith", _S),
    ("AISelect", _S),
    ("JobSat", _D),
)

SURVEY_2023 = _schema(
    ("ResponseId", _L),
    ("Employment", _S),
    ("RemoteWork", _S),
    ("EdLevel", _S),
    ("YearsCode", _S),
    ("WorkExp", _D),
    ("DevType", _S),
    ("Country", _S),
    ("Currency", _S),
    ("CompTotal", _D),
    ("ConvertedCompYearly", _D),
    ("LanguageHaveWorkedWith", _S),
    ("AISelect", _S),
    ("AIBen", _S),
)

SALARY_HISTORY = _schema(
    ("work_year", _I),
    ("experience_level", _S),
    ("employment_type", _S),
    ("job_title", _S),
    ("salary", _D),
    ("salary_currency", _S),
    ("salary_in_usd", _D),
    ("employee_residence", _S),
    ("remote_ratio", _I),
    ("company_location", _S),
    ("company_size", _S),
)

SALARY_REQUESTS = _schema(
    ("request_id", _L),
    ("role", _S),
    ("country", _S),
    ("exp_band", _S),
    ("ed_level", _S),
)

PAY_PROFILES = _schema(
    ("request_id", _L),
    ("job_title_short", _S),
    ("job_country", _S),
    ("seniority", _S),
    ("remote", _B),
    ("skills", T.ArrayType(_S, True)),
)

TABLES: dict[str, T.StructType] = {
    "postings": POSTINGS,
    "wage_benchmark": WAGE_BENCHMARK,
    "currency_rates": CURRENCY_RATES,
    "survey_2025": SURVEY_2025,
    "survey_2023": SURVEY_2023,
    "salary_history": SALARY_HISTORY,
    "salary_requests": SALARY_REQUESTS,
    "pay_profiles": PAY_PROFILES,
}
