from enrichloop.plans import corrections
from tests.oracle import check


def test_corrected_positions(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        check(corrections.republish_corrected_positions(spark, folder), folder, corrections.REPUBLISH_CORRECTED_POSITIONS_SQL)


def test_second_run_appends_nothing(spark, data_dir, tmp_path):
    table = str(tmp_path / "corrections")
    found = corrections.republish_corrected_positions(spark, data_dir, table).count()
    corrections.republish_corrected_positions(spark, data_dir, table)
    assert spark.read.parquet(table).count() == found > 0
