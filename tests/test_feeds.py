import pytest

from scanledger.queries.export import Export
from scanledger.streaming.feeds import replay_as_stream
from tests import builders as b
from tests.builders import rows


@pytest.mark.parametrize("from_files", [True, False])
def test_replay_delivers_all_rows_in_three_batches_without_shuffle(
    spark, tmp_path, written_plans, from_files
):
    records = [b.response(i // 2, "PATIENT", PatientID=str(i // 2)) for i in range(60)]
    if from_files:
        source = Export(
            spark, b.write_export(tmp_path / "export", responses=records)
        ).stream("responses")
    else:
        source = replay_as_stream(
            b.make_df(spark, "responses", *records), f"{tmp_path}/landed"
        )
    batches = []
    writer = source.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(rows(batch_df, "seq", "tags.PatientID"))
    )
    writer.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()
    assert len(batches) == 3 and all(batches)
    assert sorted(row for batch in batches for row in batch) == [
        (record["seq"], record["tags"]["PatientID"]) for record in records
    ]
    assert written_plans and not any("Exchange" in plan for plan in written_plans)
