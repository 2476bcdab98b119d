"""DuckDB reference SQL for the queries in ``jobs``."""

from worklens.queries.occupations_sql import flags_sql, threshold_flags_sql, summary
from worklens.queries.sectors_sql import sector_allocation_sql, rule_based_summary_sql
from worklens.queries.text_sql import EXTRACTED_CHUNKS, PACKED_CHUNKS, TEXT_FEATURES
from worklens.queries.valuation_sql import (
    build_capitalised_valuation_sql,
    build_category_valuation_sql,
    build_markup_valuation_sql,
)
from worklens.queries.vocabulary_sql import (
    build_learned_vocabulary_sql,
    build_polished_vocabulary_sql,
    build_terms_per_advert_sql,
)
from worklens.settings import BROAD_ANCHORS, STRICT_ANCHORS, Anchors


def _dictionary_valuation_sql(
    minimums: tuple[int, ...], anchors: Anchors, min_sim: float, polish: bool, unit: int
) -> str:
    def build_valuation_sql(min_adverts: int) -> str:
        terms = build_learned_vocabulary_sql(
            "FROM packed", anchors, min_sim, min_adverts
        )
        adverts = build_terms_per_advert_sql(
            build_polished_vocabulary_sql(terms) if polish else terms,
            "FROM packed",
            min_sim,
        )
        sectors = sector_allocation_sql(
            summary(flags_sql(adverts, "unique_data_terms >= 3", anchors))
        )
        return f"SELECT {min_adverts} AS min_adverts, * FROM ({build_markup_valuation_sql(sectors, polish, unit)})"

    valuations = " UNION ALL ".join(map(build_valuation_sql, minimums))
    return f"WITH packed AS MATERIALIZED ({PACKED_CHUNKS}) {valuations}"


def _method_totals_sql(
    method: str, valuation_sql: str, investment_col: str, unit: int = 1
) -> str:
    return f"""
    SELECT '{method}' AS method, year, sum({investment_col}) / {unit} AS total_investment,
           sum(gva_basic_prices) / {unit} AS total_gva,
           if(total_gva > 0, 100 * total_investment / total_gva, NULL) AS share_of_gva
    FROM ({valuation_sql}) GROUP BY year
    """


POLISHED_VALUATION = _dictionary_valuation_sql(
    (500, 5), STRICT_ANCHORS, 0.35, True, 1_000_000
)

STRICT_VALUATION = _dictionary_valuation_sql(
    (500, 5), STRICT_ANCHORS, 0.35, False, 1_000_000
)

BROAD_VALUATION = f"""
SELECT * EXCLUDE (min_adverts) FROM ({_dictionary_valuation_sql((5,), BROAD_ANCHORS, 0.5, False, 1)})
"""

CENSUS_VALUATION = build_category_valuation_sql(
    summary(threshold_flags_sql(EXTRACTED_CHUNKS))
)

MIXED_VALUATION = build_markup_valuation_sql(
    sector_allocation_sql(summary(threshold_flags_sql(EXTRACTED_CHUNKS, 0.5))),
    on_total_share=False,
)

CAPITALISED_VALUATION = build_capitalised_valuation_sql(
    rule_based_summary_sql(TEXT_FEATURES, "sic_code")
)

_SECTOR_TOTAL_COLUMN = "total_investment_sector"

METHOD_COMPARISON = " UNION ALL ".join(
    _method_totals_sql(*method_args)
    for method_args in (
        (
            "polished",
            f"FROM ({POLISHED_VALUATION}) WHERE min_adverts = 5",
            _SECTOR_TOTAL_COLUMN,
            10**6,
        ),
        (
            "strict",
            f"FROM ({STRICT_VALUATION}) WHERE min_adverts = 5",
            _SECTOR_TOTAL_COLUMN,
            10**6,
        ),
        ("broad", BROAD_VALUATION, _SECTOR_TOTAL_COLUMN),
        ("census", CENSUS_VALUATION, _SECTOR_TOTAL_COLUMN),
        ("threshold", MIXED_VALUATION, _SECTOR_TOTAL_COLUMN),
        ("capitalised", CAPITALISED_VALUATION, "total_data_investment"),
    )
)
