"""The corpus pipeline on documents of which each stage drops or changes one."""

import corpus_pipeline
from lendlens.llm.byte_bpe import ByteBpe, read_tokenizer
from lendlens.llm.jobs import tokenizer_file
from lendlens.llm.secret_scan import MASK
from lendlens.workspace import new_run_dir
from tests.llm.rows import prose


def test_each_stage_takes_effect(spark):
    # Credential made up for the test.
    secret, item = "password = hunter2hunter2", prose(20, 5)
    texts = {
        1: prose(90, 1),
        2: "too short to keep",
        3: f"{prose(90, 1)} more",
        4: f"{prose(60, 2)} {item} {prose(60, 3)}",
        5: f"{prose(60, 4)} {secret} {prose(60, 6)}",
        6: None,
    }
    folder = new_run_dir(spark, "test_corpus")
    rows = [(k, text, "en", f"s{k}", len(text or "")) for k, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    bpe = ByteBpe(read_tokenizer(tokenizer_file()))
    found = {row.doc_id: bpe.decode(row.token_ids) for row in corpus_pipeline.run(spark, folder).collect()}
    assert found == {1: texts[1], 5: texts[5].replace("hunter2hunter2", MASK)}
