"""Explicit schemas. Nothing is inferred, so schema drift fails the read instead of propagating.

Some names are French, as in the published tables: ``mois`` (month, as its first day), ``jour``
(day), ``annee`` (year), ``langage``, ``nombre_questions`` and ``nb_push`` (number of pushes).
"""

QUESTION_COLUMNS = ("id", "title", "creation_date", "tags", "score", "answer_count")
QUESTION_SCHEMA = (
    "id bigint, title string, creation_date timestamp_ntz, tags string, score int, "
    "answer_count int"
)

MESSAGE_SCHEMA = "message_id bigint, publish_time timestamp_ntz, payload binary"
QUEUE_ORDER = ("publish_time", "message_id")
FETCHED_MESSAGE_SCHEMA = "page_id bigint, item_no int, payload binary"

# The ``file_name`` of the lake's monthly files; daily files use ``questions_<day>.parquet``.
MONTHLY_FILE = "questions.parquet"

INPUT_TABLES = {
    "public_questions": (
        "id bigint, title string, body string, creation_date timestamp_ntz, tags string, "
        "answer_count int, comment_count int, favorite_count int, score int, "
        "accepted_answer_id bigint, last_activity_date timestamp_ntz, owner_user_id bigint, "
        "view_count int"
    ),
    "stored_questions": QUESTION_SCHEMA,
    "lake_questions": f"{QUESTION_SCHEMA}, question_day date, folder_month date, file_name string",
    "question_messages": MESSAGE_SCHEMA,
    "daily_pages": (
        "page_id bigint, run_id bigint, run_at timestamp_ntz, page_no int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "backfill_pages": (
        "page_id bigint, run_id bigint, langage string, page_no int, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "repo_events": (
        "event_id bigint, event_type string, created_at timestamp_ntz, repo_name string, "
        "actor_id bigint, payload string"
    ),
    "repo_languages": (
        "repo_name string, languages array<struct<lang_name: string, byte_count: bigint>>"
    ),
    "push_activity": "mois date, langage string, nb_push bigint",
    "tracked_languages": "langage string, crawl_order int",
    "backfill_checkpoint": "langage string",
    "ai_releases": "release_id bigint, release_name string, release_date date",
}
