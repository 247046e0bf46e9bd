from tests.support import line, timestamp_at, table
from tillmark.operators.cleaning import NO_FENCES
from tillmark.sources import schemas
from tillmark.sources.store import Store
from tillmark.streaming.lines import CleanLinesTable


def test_compacted_table_is_rewritten_only_when_batch_has_new_rows(spark):
    lines = CleanLinesTable(Store(spark), NO_FENCES)

    def merge_and_compact(*batches):
        for order_ids in batches:
            lines.merge(
                table(
                    spark,
                    [(*line(order_id), timestamp_at(1)) for order_id in order_ids],
                    schemas.FEED,
                )
            )
        lines.table.compact()
        return lines.table.read().inputFiles()

    compacted_files = merge_and_compact([1], [2])
    assert merge_and_compact([1, 2, 2]) == compacted_files
    (rewritten_file,) = merge_and_compact([2, 3])
    assert rewritten_file not in compacted_files
    assert sorted(row.order_id for row in lines.read().collect()) == [1, 2, 3]
