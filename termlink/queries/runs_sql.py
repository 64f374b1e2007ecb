"""DuckDB SQL equivalent of the preprocessing stage in ``runs``."""

from termlink.queries.rewrites_sql import blocked
from termlink.queries.text_sql import PREPARE_DESCRIPTIONS

PREPROCESS_STAGE = f"""
    SELECT *, if({blocked("match_text")}, 'user_curated_list', NULL) AS reason FROM ({PREPARE_DESCRIPTIONS})"""
