"""Budget-function lookup and row labels.

Labels follow the spending categories used in budget analysis: national
defense (function 050), enactment status by year offset, the revised
Budget Control Act (BCA) defense category and the original BCA security
category. All tests are exact text comparisons; a null never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.functions.text import pad_code

DEFENSE_FUNCTION = "050"
INTERNATIONAL_FUNCTION = "150"
DISCRETIONARY = "Discretionary"

# Original BCA security category: these agencies (Defense, Homeland
# Security, Veterans Affairs), this bureau and this account count as
# security, as does function 150 (international affairs).
SECURITY_AGENCY_CODES = ("007", "024", "029")
SECURITY_BUREAU_NAME = "National Nuclear Security Administration"
SECURITY_ACCOUNT_NAME = "Intelligence Community Management Account"

YES, NO = "yes", "no"
BCA_DEFENSE, BCA_NON_DEFENSE = "BCA.defense", "BCA.non.defense"
BCA_SECURITY, BCA_NON_SECURITY = "BCA.security", "BCA.non.security"


def budget_function_lookup(budget_subfunctions: DataFrame) -> DataFrame:
    """The function lookup with both codes padded to three characters;
    titles unchanged."""
    return budget_subfunctions.select(
        pad_code("function_code").alias("function_code"),
        F.col("function_title"),
        pad_code("subfunction_code").alias("subfunction_code"),
    )


def attach_budget_function(df: DataFrame, budget_subfunctions: DataFrame) -> DataFrame:
    """Add function_code and function_title by the (already padded)
    subfunction code; misses keep nulls. The lookup has a row per
    subfunction and is broadcast, so the fact side is never shuffled."""
    lookup = budget_function_lookup(budget_subfunctions)
    return df.join(F.broadcast(lookup), "subfunction_code", "left")


def national_defense(function_code: Column | str = "function_code") -> Column:
    fc = F.col(function_code) if isinstance(function_code, str) else function_code
    return F.when(fc == DEFENSE_FUNCTION, YES).otherwise(NO)


def year_offset(fy: str = "fy", base_year: str = "base_year") -> Column:
    return (F.col(fy) - F.col(base_year)).cast("int")


def enacted_category(offset: Column) -> Column:
    """0 request (PBR), -1 enacted, below -1 actual, above 0 projected
    (FYDP); null offset gives null."""
    return (
        F.when(offset == 0, "PBR")
        .when(offset == -1, "enacted")
        .when(offset < -1, "actual")
        .when(offset > 0, "FYDP")
    )


def is_discretionary(bea_category: str = "bea_category") -> Column:
    return F.coalesce(F.col(bea_category) == DISCRETIONARY, F.lit(False))


def bca_revised_category() -> Column:
    """BCA.defense for discretionary rows of function 050."""
    test = is_discretionary() & F.coalesce(F.col("function_code") == DEFENSE_FUNCTION, F.lit(False))
    return F.when(test, BCA_DEFENSE).otherwise(BCA_NON_DEFENSE)


def security_rule() -> Column:
    """Agency, bureau, account or function rule of the original BCA
    security category (null never matches)."""
    rule = (
        F.col("agency_code").isin(*SECURITY_AGENCY_CODES)
        | (F.col("bureau_name") == SECURITY_BUREAU_NAME)
        | (F.col("account_name") == SECURITY_ACCOUNT_NAME)
        | (F.col("function_code") == INTERNATIONAL_FUNCTION)
    )
    return F.coalesce(rule, F.lit(False))


def bca_original_category(gate: Column) -> Column:
    """BCA.security when ``gate`` holds and the row meets the security rule.

    With table scope the gate is whether any row of the budget type's whole
    table is discretionary (the published behaviour); with row scope it is
    the row's own discretionary test."""
    return F.when(F.coalesce(gate, F.lit(False)) & security_rule(), BCA_SECURITY).otherwise(BCA_NON_SECURITY)
