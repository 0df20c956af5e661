"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Every stage except the last returns rows of ``docs`` and
preserves all input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.llm.exact_dedup import drop_exact_duplicates
from fraudsieve.llm.language import LanguageModel
from fraudsieve.llm.mixing import mix_sources
from fraudsieve.llm.packing import pack_documents
from fraudsieve.llm.queries import MIX_SETTINGS, held_out, piece_checksums
from fraudsieve.llm.simhash import drop_near_duplicates
from fraudsieve.sources.tables import table_path
from fraudsieve.storage.folder import Folder
from fraudsieve.storage.scratch import output_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or isn't mostly in one known language.

    Rows are classified independently. If no row has a ``lang`` label to train on, every text that
    contains a letter is kept.
    """
    return LanguageModel.fit(docs.filter(~held_out())).keep(docs)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id.

    Null text is treated as empty, rows with a null id are dropped, and duplicate rows are kept once.
    """
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the smallest id.

    Null text is treated as empty, rows with a null id are dropped, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target size.

    Texts with no words and rows with a null id are excluded. Duplicate rows count as one document.
    """
    return mix_sources(docs, **MIX_SETTINGS).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1,024-token sequences. Null text yields only the end token."""
    return piece_checksums(pack_documents(docs))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage writes Parquet for the next stage to read, and reports its input and output row counts.
    Rerunning with the same ``output`` resumes an interrupted run after its last completed stage.
    """
    output_root = output_folder(spark, output)
    table_folder = Folder(spark, table_path(sf_dir, "documents"))
    for name, stage in STAGES:

        def run_stage(folder: Folder, source: Folder, stage=stage) -> None:
            docs = spark.read.parquet(source.path)
            output_df = folder.write_table("table", stage(spark, docs, sf_dir))
            folder.report("rows", {"read": docs.count(), "written": output_df.count()})

        table_folder = output_root.stage(name, run_stage, table_folder) / "table"
    return spark.read.parquet(table_folder.path)
