"""SQL over session views binds dates and names instead of pasting them."""

import datetime as dt

from fxledger.operators import cleanse
from fxledger.plans import views
from fxledger.sources import EXCHANGE_RATES_RAW


def test_start_date_stays_a_date(spark):
    rows = [(1, "GBP", "EUR", "2021-01-05", "1.1"), (2, "GBP", "EUR", "2023-01-05", "1.2"),
            (3, "GBP", "EUR", "2023-01-06", "1.5")]
    cleanse.clean_exchange_rates(spark.createDataFrame(rows, EXCHANGE_RATES_RAW)
                                 ).createOrReplaceTempView("quotes_for_test")
    out = views.rate_change_sql(spark, "quotes_for_test", dt.date(2023, 1, 1)).collect()
    assert [r["effective_date"].year for r in out] == [2023, 2023]
    assert abs(out[0]["rate_change_percentage"] - 25.0) < 1e-9
    assert out[1]["rate_change_percentage"] is None


def test_view_name_is_an_identifier(spark):
    spark.createDataFrame(
        [(dt.date(2024, 1, 3), "France", 1, 10, 2.5)],
        "transaction_date date, country string, customer_id long, transaction_id long, "
        "amount_in_eur double").createOrReplaceTempView("ledger_for_test")
    out = views.monthly_summary_sql(spark, "ledger_for_test").collect()
    assert [tuple(r) for r in out] == [("2024-01", "France", 1, 1, 2.5)]
