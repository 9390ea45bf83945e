"""Document, vector, prompt and question-answering jobs over a data folder.

Each job takes (spark, data_dir). The vector collection is the folder's
``chunk_vectors`` table, attached (not copied) as the current version of a
collection in a fresh run folder, with the manifest model 'embed-large-v1',
128 dimensions and cosine similarity. Model calls use the offline backends
unless a caller passes others to the underlying operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeinsight.functions.backends import EchoGenerator, HashingEmbedder, OverlapJudge
from lakeinsight.operators import (answer_grounding, answer_traces, backlog, chunking, documents, evaluation, hybrid_search, prompts, rag,
                                  vectors)
from lakeinsight.operators.vectors import Manifest
from lakeinsight.plans import knowledge_base
from lakeinsight.session import run_folder
from lakeinsight.sources.tables import read_table, table_path

MANIFEST = Manifest("embed-large-v1", 128, "cosine")


def default_embedder(manifest: Manifest = MANIFEST) -> HashingEmbedder:
    return HashingEmbedder(manifest.model, manifest.dimension)


def default_generator() -> EchoGenerator:
    return EchoGenerator()


def _current(spark, data_dir):
    return documents.current_revisions(read_table(spark, data_dir, "guides"))


def _chunks(spark, data_dir):
    return chunking.chunk_documents(_current(spark, data_dir))


def attached_collection(spark: SparkSession, data_dir: str) -> str:
    root = run_folder(spark, "collection")
    vectors.attach(spark, root, table_path(data_dir, "chunk_vectors"), MANIFEST)
    return root


def run_guides_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.merge_into_table(spark, run_folder(spark, "guides-current"), read_table(spark, data_dir, "guides"))


def run_make_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.make_documents(_current(spark, data_dir))


def run_chat_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return backlog.chat_backlog(read_table(spark, data_dir, "chat_inbox"))


def run_document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.document_stats(_current(spark, data_dir))


def run_heading_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.heading_outline(_current(spark, data_dir))


def run_chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chunks(spark, data_dir)


def run_chunk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunking.chunk_stats(_chunks(spark, data_dir))


def run_chunk_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunking.chunk_overlap(_chunks(spark, data_dir))


def run_embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return knowledge_base.embed_text(_chunks(spark, data_dir), MANIFEST, default_embedder())


def run_open_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.open_collection(spark, attached_collection(spark, data_dir), MANIFEST)


def run_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    writes = read_table(spark, data_dir, "chunk_vectors")
    return vectors.index_upsert(spark, run_folder(spark, "collection"), writes, MANIFEST)


def run_collection_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.compact_collection(spark, attached_collection(spark, data_dir), MANIFEST)


def run_vector_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.vector_quality_check(read_table(spark, data_dir, "chunk_vectors"),
                                        read_table(spark, data_dir, "guides"), MANIFEST,
                                        f"{run_folder(spark, 'quarantine')}/points")


def run_similarity_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.similarity_topk(read_table(spark, data_dir, "chunk_vectors"), MANIFEST)


def run_similarity_topk_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.similarity_topk(read_table(spark, data_dir, "chunk_vectors"), MANIFEST, approximate=True)


def run_stuff_context(spark: SparkSession, data_dir: str) -> DataFrame:
    points = read_table(spark, data_dir, "chunk_vectors")
    return vectors.stuff_context(vectors.similarity_topk(points, MANIFEST), points)


def run_knowledge_base_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return knowledge_base.knowledge_base_index(spark, run_folder(spark, "kb"), read_table(spark, data_dir, "guides"),
                                               MANIFEST, default_embedder())


def run_index_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    points, _ = knowledge_base.index_if_empty(spark, attached_collection(spark, data_dir),
                                              read_table(spark, data_dir, "guides"), MANIFEST, default_embedder())
    return points.select("doc_id", "chunk_index", "start_index")


def run_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    return knowledge_base.index_append(spark, attached_collection(spark, data_dir),
                                       read_table(spark, data_dir, "guides"), MANIFEST, default_embedder())


def run_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    return rag.retrieve(read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "chunk_vectors"),
                        MANIFEST, default_embedder())


def run_render_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.render_prompt(read_table(spark, data_dir, "prompt_requests"),
                                 read_table(spark, data_dir, "prompt_templates"))


def run_llm_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.llm_generate(read_table(spark, data_dir, "prompt_requests"),
                                read_table(spark, data_dir, "prompt_templates"), default_generator())


def run_prompt_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.prompt_chain(read_table(spark, data_dir, "prompt_requests"),
                                read_table(spark, data_dir, "prompt_templates"), default_generator())


def run_text_to_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.text_to_sql(read_table(spark, data_dir, "prompt_requests"),
                               read_table(spark, data_dir, "prompt_templates"), default_generator())


def run_stats_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return prompts.stats_insights(read_table(spark, data_dir, "customer_profiles"),
                                  read_table(spark, data_dir, "prompt_templates"), default_generator())


def run_rag_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rag.rag_query(read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "chunk_vectors"),
                         MANIFEST, default_embedder(), default_generator())


def run_retrieval_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    return rag.retrieval_qa(read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "chunk_vectors"),
                            read_table(spark, data_dir, "prompt_templates"), MANIFEST, default_embedder(),
                            default_generator())


def run_conversation_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    return rag.conversation_memory(read_table(spark, data_dir, "conversations"))


def run_history_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return rag.history_tail(read_table(spark, data_dir, "conversations"))


def run_conversational_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    return rag.conversational_qa(spark, read_table(spark, data_dir, "questions"),
                                 read_table(spark, data_dir, "chunk_vectors"),
                                 read_table(spark, data_dir, "prompt_templates"), MANIFEST, default_embedder(),
                                 default_generator())


def run_question_set_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rag.question_set_answers(spark, read_table(spark, data_dir, "questions"),
                                    read_table(spark, data_dir, "chunk_vectors"),
                                    read_table(spark, data_dir, "prompt_templates"), MANIFEST, default_embedder(),
                                    default_generator())


def run_traced_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "traced-answers")
    return answer_traces.traced_question_answers(
        spark, read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "chunk_vectors"), read_table(spark, data_dir, "prompt_templates"),
        MANIFEST, default_embedder(), default_generator(), f"{root}/answers", f"{root}/spans")


def run_answer_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    return answer_grounding.answer_grounding(
        spark, read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "chunk_vectors"), read_table(spark, data_dir, "prompt_templates"),
        MANIFEST, default_embedder(), default_generator(), OverlapJudge(), f"{run_folder(spark, 'answer-grounding')}/counts")


def run_hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return hybrid_search.hybrid_search(read_table(spark, data_dir, "passages"), read_table(spark, data_dir, "judged_questions"))


def run_retrieval_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.retrieval_evaluation(
        read_table(spark, data_dir, "passages"), read_table(spark, data_dir, "judged_questions"), read_table(spark, data_dir, "relevance"),
        f"{run_folder(spark, 'retrieval-evaluation')}/misses")


def run_rag_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    from lakeinsight.plans.rag_suite import rag_suite_run

    return rag_suite_run(spark, read_table(spark, data_dir, "guides"), attached_collection(spark, data_dir),
                         read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "prompt_templates"),
                         MANIFEST, default_embedder(), default_generator())
