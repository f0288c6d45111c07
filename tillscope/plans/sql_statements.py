"""SQL building blocks that state, in DuckDB's dialect, what the analyses return.

They are used by the test suite as independent statements of each analysis
over the same input tables (registered as views named ``store_day_reports``,
``store_master`` and ``csv_uploads``).  Each analysis module keeps its own
statements next to its code; this module only holds the common prefix that
defines the day table and the panel.
"""

from __future__ import annotations

# Common table expressions: valid reports, the day table, the store rows and the panel.
PANEL_CTES = """
valid_reports AS (
    SELECT * FROM store_day_reports
    WHERE (Open IS NULL OR Open IN (0, 1))
      AND (Promo IS NULL OR Promo IN (0, 1))
      AND (SchoolHoliday IS NULL OR SchoolHoliday IN (0, 1))
      AND (StateHoliday IS NULL OR StateHoliday IN ('0', 'a', 'b', 'c'))
      AND (Sales IS NULL OR Sales >= 0)
      AND (Customers IS NULL OR Customers >= 0)
      AND DayOfWeek = isodow(Date)
),
day_rows AS (
    SELECT Store, Date, DayOfWeek, Sales, Customers, Open, Promo, StateHoliday, SchoolHoliday,
           report_id, received_at, n_reports
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY Store, Date ORDER BY received_at DESC, report_id DESC) AS rn,
               count(DISTINCT report_id) OVER (PARTITION BY Store, Date) AS n_reports
        FROM valid_reports
    ) ranked
    WHERE rn = 1
),
store_rows AS (
    SELECT DISTINCT Store, StoreType, Assortment,
           CASE WHEN isnan(CompetitionDistance) THEN NULL ELSE CompetitionDistance END AS CompetitionDistance,
           CompetitionOpenSinceMonth, CompetitionOpenSinceYear, Promo2, Promo2SinceWeek, Promo2SinceYear,
           PromoInterval
    FROM store_master
),
panel AS (
    SELECT d.Store, d.Date, d.DayOfWeek, d.Sales, d.Customers, d.Open, d.Promo, d.StateHoliday,
           d.SchoolHoliday, s.StoreType, s.Assortment, s.CompetitionDistance, s.CompetitionOpenSinceMonth,
           s.CompetitionOpenSinceYear, s.Promo2, s.Promo2SinceWeek, s.Promo2SinceYear, s.PromoInterval,
           CAST(year(d.Date) AS INTEGER) AS year,
           CAST(month(d.Date) AS INTEGER) AS month,
           CAST(datediff('day', make_date(s.CompetitionOpenSinceYear, 1, 1), d.Date) AS INTEGER)
               AS days_to_competitor
    FROM day_rows d JOIN store_rows s ON d.Store = s.Store
),
open_panel AS (
    SELECT * FROM panel WHERE Open = 1
)
"""


def with_panel(body: str, extra_ctes: str = "") -> str:
    """A statement over the panel: the common CTEs, ``extra_ctes``, then ``body``.

    ``extra_ctes`` continues the WITH list, so it starts with a comma.
    """
    return "WITH " + PANEL_CTES.strip() + extra_ctes.rstrip() + "\n" + body.strip()


def rounded(expr: str, places: int | None) -> str:
    """DuckDB form of half-to-even rounding to ``places`` decimals."""
    if places is None:
        return f"CAST({expr} AS DOUBLE)"
    scale = 10**places
    return f"(round_even(CAST({expr} AS DOUBLE) * {scale}, 0) / {scale} + 0.0)"


def stats_select(value: str, places: int | None) -> str:
    """Select list of the eight summary statistics of ``value``."""
    q = f"quantile_cont({value}, [0.25, 0.5, 0.75])"
    parts = [
        f"CAST(count({value}) AS BIGINT) AS count",
        f"{rounded(f'avg({value})', places)} AS mean",
        f"{rounded(f'stddev_samp({value})', places)} AS std",
        f"{rounded(f'min({value})', places)} AS min",
        f"{rounded(f'({q})[1]', places)} AS p25",
        f"{rounded(f'({q})[2]', places)} AS p50",
        f"{rounded(f'({q})[3]', places)} AS p75",
        f"{rounded(f'max({value})', places)} AS max",
    ]
    return ",\n       ".join(parts)
