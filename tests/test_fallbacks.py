"""The size-checked literal predicates and their join fallbacks agree."""

from costlens.operators import current, quality
from costlens.operators.accounts import account_filter
from costlens.sources.accounts import load_accounts
from costlens.sources.tables import read_input
from tests.frames import assert_same_rows, spark_rows


def test_current_lines_inline_and_join_paths_agree(spark, odd):
    billing = read_input(spark, odd, "billing_lines")
    cols = ["line_item_usage_account_id", "line_item_unblended_cost"]
    inline = current.current_lines(billing, cols, current.current_selector(billing))
    joined = current.current_lines(billing, cols, current.current_selector(billing, inline_limit=0))
    assert current.current_selector(billing, inline_limit=0).newest is not None
    assert_same_rows(spark_rows(inline), spark_rows(joined))


def test_account_filter_inline_and_join_paths_agree(spark, odd):
    billing = read_input(spark, odd, "billing_lines").select("line_item_usage_account_id")
    accounts = load_accounts(read_input(spark, odd, "account_list_lines"))
    inline = account_filter(accounts).keep(billing)
    joined = account_filter(accounts, inline_limit=0).keep(billing)
    assert account_filter(accounts, inline_limit=0).ids is None
    assert_same_rows(spark_rows(inline), spark_rows(joined))


def test_restatement_inline_and_join_paths_agree(spark, odd, monkeypatch):
    billing = read_input(spark, odd, "billing_lines")
    inline = spark_rows(quality.delivery_restatement_diff(billing))
    monkeypatch.setattr(quality, "INLINE_DELIVERIES", 0)
    joined = spark_rows(quality.delivery_restatement_diff(billing))
    assert_same_rows(inline, joined)
