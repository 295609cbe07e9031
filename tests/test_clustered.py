"""Lookups in the clustered ledger skip most files."""

from collections import Counter, defaultdict

from fxledger.plans.batch_job import ledger_clustered_table
from fxledger.plans.cleansing import customer_ledger
from fxledger.sources.clustered import read_clustered, write_clustered


def _most_files_beyond_share(rows, column):
    """The largest share of files read for a value, less the share of rows that have it."""
    files = defaultdict(list)
    for r in rows:
        files[r.file].append(r[column])
    known = [[v for v in values if v is not None] for values in files.values()]
    ranges = [(min(values), max(values)) for values in known if values]
    counts = Counter(r[column] for r in rows if r[column] is not None)
    return max(sum(low <= v <= high for low, high in ranges) / len(files) - n / len(rows)
               for v, n in counts.items())


def test_lookups_read_few_files(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = ledger_clustered_table(spark, folder).collect()
    assert len({r.file for r in rows}) >= 64
    assert Counter(r[:-1] for r in rows) == Counter(
        map(tuple, customer_ledger(spark, folder).collect()))
    for column in ("customer_id", "transaction_date"):
        assert _most_files_beyond_share(rows, column) <= 0.25


def test_writing_again_replaces_the_table(spark, data_dir, scratch):
    ledger = customer_ledger(spark, f"{data_dir}/sf0.001").checkpoint()
    write_clustered(ledger, f"{scratch}/table")
    write_clustered(ledger.filter("customer_id IS NULL"), f"{scratch}/table")
    assert (read_clustered(spark, f"{scratch}/table").count()
            == ledger.filter("customer_id IS NULL").count() > 0)
    write_clustered(ledger.limit(0), f"{scratch}/table")
    assert read_clustered(spark, f"{scratch}/table").count() == 0
