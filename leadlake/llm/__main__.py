"""Apply one corpus operator to the tables of a folder, and write its result as Parquet.

    python -m leadlake.llm near-copies /data /results/near-copies
    python -m leadlake.llm urls /data /results/urls --rule block example.org /private/

Most jobs read ``documents.parquet``. ``toxicity`` also reads ``labels``, and ``contamination`` also
reads ``benchmark``. ``page-texts`` reads ``pages``, and ``urls`` reads ``pages`` and a
``block_list`` of URLs. ``preferences`` reads the turns of both sides from ``preferences``.
``repaired-chats`` and ``chat-faults`` read ``conversations``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from leadlake.llm import (
    bpe,
    collocations,
    conversation_repair,
    decontamination,
    exact_dedup,
    html_text,
    licenses,
    line_dedup,
    sentence_pieces,
    simhash,
    toxicity,
)
from leadlake.llm.arrays import BATCH_BYTES
from leadlake.llm.preferences import format_preferences
from leadlake.llm.url_filter import Rule, filter_urls
from leadlake.session import build_session

JOBS = {
    "page-texts": html_text.page_texts,
    "licenses": licenses.license_findings,
    "toxicity": toxicity.toxicity_scores,
    "exact-copies": exact_dedup.exact_copies,
    "repeated-lines": line_dedup.deduplicated_lines,
    "near-copies": simhash.simhash_components,
    "contamination": decontamination.benchmark_overlap,
    "collocations": collocations.top_collocations,
}
CHAT_JOBS = {
    "repaired-chats": conversation_repair.repaired_turns,
    "chat-faults": conversation_repair.repair_report,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m leadlake.llm",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_names = [*JOBS, *CHAT_JOBS, "urls", "preferences", "tokens", "pieces"]
    parser.add_argument("job", choices=job_names)
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("output_dir", help="a new folder for the result")
    parser.add_argument("--ranks", help="tokens: the vocabulary, as a .tiktoken file")
    parser.add_argument("--model", help="pieces: the SentencePiece .model file")
    parser.add_argument(
        "--rule",
        nargs=3,
        action="append",
        default=[],
        metavar=("VERDICT", "HOST", "PATH"),
        help="urls: allow or block a path on a host and its subdomains; may be repeated",
    )
    args = parser.parse_args(argv)
    if args.job == "tokens" and not args.ranks:
        parser.error("tokens needs --ranks")
    if args.job == "pieces" and not args.model:
        parser.error("pieces needs --model")
    if any(verdict not in ("allow", "block") for verdict, _, _ in args.rule):
        parser.error("a rule's verdict must be allow or block")

    spark = spark or build_session()
    if args.job == "urls":
        pages = spark.read.parquet(f"{args.data_dir}/pages.parquet")
        block_list = spark.read.parquet(f"{args.data_dir}/block_list.parquet")
        rules = [Rule(verdict, host.lower(), path) for verdict, host, path in args.rule]
        result = filter_urls(pages, block_list, rules)
    elif args.job == "preferences":
        result = format_preferences(
            spark.read.parquet(f"{args.data_dir}/preferences.parquet")
        )
    elif args.job == "tokens":
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        docs = spark.read.parquet(f"{args.data_dir}/documents.parquet")
        result = bpe.encode_with_digests(docs, bpe.Tokenizer.from_file(args.ranks))
    elif args.job == "pieces":
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        docs = spark.read.parquet(f"{args.data_dir}/documents.parquet")
        model = sentence_pieces.PieceModel.from_file(args.model)
        result = sentence_pieces.encode_with_digests(docs, model)
    elif args.job in CHAT_JOBS:
        turns = spark.read.parquet(f"{args.data_dir}/conversations.parquet")
        result = CHAT_JOBS[args.job](conversation_repair.repair_segments(turns))
    else:
        result = JOBS[args.job](spark, args.data_dir)
    result.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
