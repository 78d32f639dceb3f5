"""Column-level cleaners for vendor feeds.

Each function maps raw columns to standardised ones with built-in expressions only, so the
whole silver layer stays inside whole-stage code generation.  Enum tests compare the trimmed,
lower-cased value; "kept raw" means the original text, neither trimmed nor folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from secmdm.rules import DEFAULT_RULES, Rules

REGIONS = ("US", "EMEA", "APAC")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded(c: Column | str) -> Column:
    """Trimmed, lower-cased text used for enum matching."""
    return F.lower(F.trim(_c(c)))


def clean_identifier(c: Column | str) -> Column:
    """CUSIP, ISIN, SEDOL: drop every non-alphanumeric character and upper-case; NULL stays NULL.

    Most identifiers are already clean, so a match test runs first and the (much slower)
    replacement only runs on values that need it.
    """
    col = _c(c)
    return F.when(col.rlike(r"\A[A-Za-z0-9]*\z"), F.upper(col)).otherwise(
        F.upper(F.regexp_replace(col, r"[^A-Za-z0-9]", ""))
    )


def clean_code(c: Column | str) -> Column:
    """Symbols, tickers, sector codes, fund ISINs: trim and upper-case, punctuation kept."""
    return F.upper(F.trim(_c(c)))


def clean_label(c: Column | str) -> Column:
    """Change types, attribute names, approval statuses: trim and lower-case."""
    return folded(c)


def clean_name(c: Column | str) -> Column:
    """Issuer names are only trimmed."""
    return F.trim(_c(c))


def master_vendor(c: Column | str, rules: Rules = DEFAULT_RULES, keep_moodys: bool = False) -> Column:
    """Vendor of a master delivery.

    The master feed relabels every Moody's spelling as ``bloomberg`` so that silver carries
    two vendors; ``keep_moodys=True`` keeps them apart as ``moody's`` instead.
    """
    v = folded(c)
    moodys = F.lit("moody's") if keep_moodys else F.lit("bloomberg")
    return (
        F.when(_c(c).isNull(), F.lit("unknown"))
        .when(v.isin(*rules.moodys_spellings), moodys)
        .when(v == "factset", F.lit("factset"))
        .when(v == "bloomberg", F.lit("bloomberg"))
        .otherwise(_c(c))
    )


def changelog_vendor(c: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Vendor of a change-log entry: Moody's spellings unify as ``moody's``."""
    v = folded(c)
    return (
        F.when(_c(c).isNull(), F.lit("unknown"))
        .when(v.isin(*rules.moodys_spellings), F.lit("moody's"))
        .when(v.isin("factset", "bloomberg", "internal-mdm"), v)
        .otherwise(_c(c))
    )


def etf_vendor(c: Column | str) -> Column:
    """Vendor of a constituent row: ``factset`` or, for anything else including NULL, ``bloomberg``."""
    return F.when(folded(c) == "factset", F.lit("factset")).otherwise(F.lit("bloomberg"))


def share_class(c: Column | str) -> Column:
    """Share class enum; unknown classes are kept raw and NULL means common stock."""
    v = folded(c)
    return (
        F.when(_c(c).isNull(), F.lit("common"))
        .when(v == "class a", F.lit("class a"))
        .when(v == "class b", F.lit("class b"))
        .when(v.isin("preferred", "pref"), F.lit("preferred"))
        .when(v == "adr", F.lit("adr"))
        .when(v.isin("common", "common stock"), F.lit("common"))
        .otherwise(_c(c))
    )


def region(c: Column | str) -> Column:
    """Region enum: US, EMEA, APAC; anything else, NULL included, counts as US."""
    v = F.upper(F.trim(_c(c)))
    return F.when(v.isin(*REGIONS), v).otherwise(F.lit("US"))


def scope_region(c: Column | str) -> Column:
    """Change-log scope: ``Us``, ``Emea``, ``Apac``, ``Global``; anything else is ``Global``."""
    v = folded(c)
    return F.when(v.isin("us", "emea", "apac", "global"), F.initcap(v)).otherwise(F.lit("Global"))


def change_module(c: Column | str) -> Column:
    """Change-log module in title case for the four known modules; others kept raw."""
    v = folded(c)
    return F.when(
        v.isin("identifiers", "sectors", "adr mapping", "etf composition"), F.initcap(v)
    ).otherwise(_c(c))


def holdings_sub_product(c: Column | str) -> Column:
    """Holdings sub-product: lower-cased without trimming; unknown values are share classes."""
    v = F.lower(_c(c))
    return F.when(v.isin("adr", "etf", "shareclass"), v).otherwise(F.lit("shareclass"))


def sub_product(is_etf: Column | str, is_adr: Column | str, share_cls: Column | str) -> Column:
    """Master sub-product: an ETF flag wins, then ADR by flag or class, else share class."""
    return (
        F.when(_c(is_etf), F.lit("etf"))
        .when((_c(share_cls) == "adr") | _c(is_adr), F.lit("adr"))
        .otherwise(F.lit("shareclass"))
    )


def ticker_suffix_pattern(rules: Rules = DEFAULT_RULES) -> str:
    """Regex for a ticker that ends in a space or a dot followed by an accepted exchange suffix."""
    return r"[ .](" + "|".join(rules.ticker_suffixes) + r")$"


def adr_mapping_issue(
    is_adr: Column | str,
    region_col: Column | str,
    vendor_col: Column | str,
    ts: Column | str,
    ticker: Column | str,
    rules: Rules = DEFAULT_RULES,
) -> Column:
    """EMEA Bloomberg ADR delivered after the ticker change whose ticker lacks an accepted suffix.

    An empty ticker is flagged; any NULL input gives false.
    """
    since = F.lit(rules.ticker_change).cast("timestamp")
    cond = (
        _c(is_adr)
        & (_c(region_col) == "EMEA")
        & (_c(vendor_col) == "bloomberg")
        & (_c(ts) >= since)
        & ~_c(ticker).rlike(ticker_suffix_pattern(rules))
    )
    return F.coalesce(cond, F.lit(False))


def error_codes(notes: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Every error code cited in the notes, in order, comma-joined; '' if none, NULL for NULL notes."""
    return F.array_join(F.regexp_extract_all(_c(notes), F.lit(rules.error_code_pattern), 1), ",")


def is_approved(status: Column | str) -> Column:
    """Approval flag on a standardised status; NULL stays NULL."""
    return _c(status) == "approved"


def has_value(c: Column | str) -> Column:
    """Non-NULL and non-empty."""
    return _c(c).isNotNull() & (_c(c) != "")


def blank_as_null(c: Column | str) -> Column:
    return F.nullif(_c(c), F.lit(""))
