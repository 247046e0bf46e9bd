from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    create_documents_df,
    preserves_colliding_columns,
    random_text,
    with_colliding_columns,
)
from tests.support import table

# The insult and the email address are synthetic test data.
INSULT = "You worthless idiot."
ADDRESS = "jo.doe@mail.example.org"


def run_pipeline_stages(spark, data_dir, rows, labels) -> dict[str, list]:
    with_colliding_columns(create_documents_df(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return {
        name: spark.read.parquet(f"{data_dir}/out/{name}").collect()
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, surrogate_key):
    clean = [(i, random_text(i, 60), "hot" if i < 170 else "small") for i in range(200)]
    toxic = [(i, f"{random_text(i, 20)}. {INSULT}", "hot") for i in range(200, 240)]
    duplicates = [
        (240, clean[0][1], "small"),
        (241, f"{clean[1][1]} more", "hot"),
        clean[2],
    ]
    edge_cases = [
        (250, f"{random_text(250, 30)} {ADDRESS}", None),
        (251, None, "hot"),
        (252, "", "hot"),
    ]
    edge_cases += [(None, random_text(9, 3000), "hot")]
    labels = [(i, int(i >= 200)) for i in range(100, 230)]
    outputs = run_pipeline_stages(
        spark, tmp_path, clean + toxic + duplicates + edge_cases, labels
    )
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }

    assert id_counts["toxicity"] == Counter(
        row[0] for row in clean + duplicates + edge_cases
    )
    assert (
        id_counts["near_dedup"]
        == id_counts["pii"]
        == Counter([*range(200), 250, 251, None])
    )
    changed = set(outputs["pii"]) - set(outputs["near_dedup"])
    assert [(row.doc_id, ADDRESS in row.text) for row in changed] == [(250, False)]
    assert {id_counts["mixing"][i] for i in range(170)} == {0, 1} and min(
        id_counts["mixing"][i] for i in range(170, 200)
    ) >= 1
    assert id_counts["mixing"][250] > 1 and set(outputs["mixing"]) <= set(
        outputs["pii"]
    )
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.piece == 0)
        == id_counts["mixing"]
    )
    assert all(
        preserves_colliding_columns(outputs[name])
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        len(
            {
                tuple(outputs[name][0].asDict())
                for name, _ in corpus_pipeline.STAGES[:-1]
            }
        )
        == 1
    )


def test_all_stages_handle_empty_input(spark, tmp_path, surrogate_key):
    assert not any(run_pipeline_stages(spark, tmp_path, [], []).values())
