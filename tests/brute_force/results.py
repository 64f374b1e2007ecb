"""Expected output rows for the built-in jobs. Each public method is named after its job."""

import re
from collections import Counter, namedtuple
from datetime import UTC, datetime
from functools import cached_property
from itertools import combinations, product

from termlink import rules
from tests.brute_force import scores, text
from tests.brute_force.matching import (
    LEVEL_ORDER,
    VETO_REASON,
    ParquetTables,
    ReferenceMatcher,
    Verdict,
    group_by,
    get_moieties,
    single_or_none,
    filter_most_moieties,
)

FeedRow = namedtuple("FeedRow", "submission key record raw_text raw_form")
BATCH_SIZE = 10_000


def key_order(key):
    return key[0], key[1] is not None, key[1]


def pack_next_batch(sizes, batch_size=BATCH_SIZE):
    """Select the next batch from {(dataset_id, submission_id): size} and return its running totals."""
    queue = sorted(sizes, key=lambda s: (sizes[s] is not None, s[1], s[0]))
    if queue and sizes[queue[0]] is None:
        return {queue[0]: None}
    batch, total = {}, 0
    for submission in queue:
        if batch and max(total, total + sizes[submission]) > batch_size:
            break
        batch[submission] = total = total + sizes[submission]
    return batch


def assign_batch_numbers(sizes, batch_size=BATCH_SIZE):
    batch_numbers, batch_no = {}, 0
    while remaining := {
        submission: size
        for submission, size in sizes.items()
        if submission not in batch_numbers
    }:
        batch_no += 1
        batch_numbers |= dict.fromkeys(pack_next_batch(remaining, batch_size), batch_no)
    return batch_numbers


def differences(left, right, key):
    """Full outer join two lists of tuples and count mismatches per column as [all rows, matched rows only]."""
    num_columns = len((left + right)[0])
    left_by_key = group_by(left, key)
    right_by_key = group_by(right, key)
    counts = [[0, 0] for _ in range(num_columns)]
    for join_key in set(left_by_key) | set(right_by_key):
        for a, b in product(
            left_by_key[join_key] or [(None,) * num_columns],
            right_by_key[join_key] or [(None,) * num_columns],
        ):
            for i in range(num_columns):
                counts[i][0] += a[i] != b[i]
                counts[i][1] += a[i] != b[i] and bool(
                    left_by_key[join_key] and right_by_key[join_key]
                )
    return counts


class Feeds:
    """Cached input tables and views derived from them."""

    def __init__(self, folder):
        self.tables = ParquetTables(folder)
        self.m = ReferenceMatcher(self.tables)

    @cached_property
    def rows(self):
        raw_rows = [("source_a", r, r.drug, " ") for r in self.tables["source_a"]]
        raw_rows += [
            ("source_b", r, r.medication_name_value, r.form_in_text)
            for r in self.tables["source_b"]
        ]
        return [
            FeedRow(
                (feed, r.submission_id),
                None if raw_text is None else (raw_text.lower(), text.lower(form)),
                r,
                raw_text,
                form,
            )
            for feed, r, raw_text, form in raw_rows
        ]

    @cached_property
    def descriptions(self):
        return Counter(row.key for row in self.rows if row.key)

    @cached_property
    def texts(self):
        return sorted({description for description, _ in self.descriptions})

    @cached_property
    def match_texts(self):
        return sorted({self.m.prepare(*key)[1] for key in self.descriptions})

    @cached_property
    def stripped_texts(self):
        return sorted({self.m.stripped(t) for t in self.match_texts} - {""})

    @cached_property
    def pairs(self):
        return {(r.description, r.match_term) for r in self.tables["reviewed_matches"]}

    @cached_property
    def sizes(self):
        by_submission = group_by(self.tables["requests"], lambda r: r[:2])
        return {
            s: max({r.distinct_records for r in rows} - {None}, default=None)
            for s, rows in by_submission.items()
        }

    @cached_property
    def finished(self):
        return {r[:2] for r in self.tables["responses"] if r.status == "success"}

    @cached_property
    def pending(self):
        return {
            submission: size
            for submission, size in self.sizes.items()
            if submission not in self.finished
        }

    def descriptions_of(self, submissions):
        return {
            row.key for row in self.rows if row.key and row.submission in submissions
        }

    def scored_pairs(self, *scorers):
        return [
            (*pair, *(0 if None in pair else scorer(*pair) for scorer in scorers))
            for pair in self.pairs
        ]

    def close_names(self, scorer, cutoff):
        names = {concept.concept_name for concept in self.m.concepts.values()}
        return [
            (t, name, score)
            for t in self.texts
            for name in names
            if (score := scorer(t, name)) >= cutoff
        ]

    def step_rows(self, step):
        return [(t, *verdict) for t in self.match_texts if (verdict := step(t))]

    def flat(self, record):
        meta = record.meta or {}
        feed = meta.get("feed") or {}
        return (
            *record[:-1],
            meta.get("event_id"),
            feed.get("system_name"),
            feed.get("release_no"),
        )


class ExpectedResults(Feeds):
    def adapt_source(self):
        for row in self.rows:
            r = row.record
            yield *row.submission, r.record_id, r.org_code, r.prescribed_at, r.received_at, row.raw_text, row.raw_form

    def distinct_descriptions(self):
        return [(*key, count) for key, count in self.descriptions.items()]

    def validate_submissions(self):
        by_submission = group_by(self.rows, lambda row: row.submission)
        for submission in set(by_submission) | set(self.sizes):
            rows = by_submission[submission]
            non_null_count = sum(row.key is not None for row in rows)
            yield *submission, len(rows), non_null_count, non_null_count < len(
                rows
            ) / 2, submission in self.sizes

    def pending_submissions(self):
        return [(*submission, size) for submission, size in self.pending.items()]

    def pack_submissions(self):
        return [
            (*submission, self.sizes[submission], total)
            for submission, total in pack_next_batch(self.pending).items()
        ]

    def read_submissions(self):
        batch = pack_next_batch(self.pending)
        return [
            (*r.submission, r.record.record_id, r.raw_text, r.raw_form)
            for r in self.rows
            if r.submission in batch
        ]

    def plan_rerun_batches(self):
        return [
            (*submission, self.sizes[submission], n)
            for submission, n in assign_batch_numbers(self.sizes).items()
        ]

    def unseen_batches(self):
        unseen = sorted(
            set(self.descriptions) - self.descriptions_of(self.finished), key=key_order
        )
        return [
            (
                *key,
                i // BATCH_SIZE + 1,
                i // BATCH_SIZE == (len(unseen) - 1) // BATCH_SIZE,
            )
            for i, key in enumerate(unseen)
        ]

    def submission_status(self):
        priority = {
            "success": 0,
            "processing": 1,
            "running_final_batch": 2,
            "running": 3,
        }
        logs = group_by(set(self.tables["responses"]), lambda r: r[:2])
        for submission in self.sizes:
            log = logs[submission]
            latest = min(
                log,
                key=lambda r: (
                    -r.run_date.timestamp(),
                    priority.get(r.status, 4),
                    r.status,
                ),
                default=None,
            )
            attempts = sum(r.status in ("running", "running_final_batch") for r in log)
            yield *submission, latest and latest.status, latest and latest.run_date, attempts, submission in self.finished

    def flatten_structs(self):
        return map(self.flat, self.tables["source_b"])

    def compare_tables(self):
        right = list(set(self.flatten_structs()))
        left = [row for row in right if row[6] < datetime(2025, 1, 1, tzinfo=UTC)]
        columns = (
            *self.tables["source_b"][0]._fields[:-1],
            "meta_event_id",
            "meta_feed_system_name",
            "meta_feed_release_no",
        )
        counts = differences(left, right, lambda row: row[0])
        return [
            (column, *count, len(left), len(right))
            for column, count in zip(columns, counts)
        ]

    def current_concepts(self):
        return self.m.concepts.values()

    def former_names(self):
        return self.m.former_names

    def former_ids(self):
        rows = [("VTMID", r.vtmidprev, r.vtmid, r.nm) for r in self.m.valid("vtm")]
        rows += [("VPID", r.vpidprev, r.vpid, r.nm) for r in self.m.valid("vmp")]
        return [
            (*row[:3], text.match_name(row[3])) for row in rows if row[1] is not None
        ]

    def parsed_concepts(self):
        return self.m.parsed

    def dedupe_products(self):
        return [
            (c.concept_id, c.parent_id, c.concept_name, c.match_name)
            for c in self.m.products
        ]

    def dedupe_parsed_products(self):
        return [(row.concept_id, *row[2:]) for row in self.m.parsed_products]

    def stop_vocabulary(self):
        return [(word,) for word in self.m.stop_words]

    def lift_to_generic(self):
        return [(apid, *lift) for apid, lift in self.m.lifts.items()]

    def concept_catalog(self):
        return [(concept_id, *entry) for concept_id, entry in self.m.catalog.items()]

    def resolve_retired_ids(self):
        edges = [(r.vtmidprev, r.vtmid) for r in self.tables["vtm"]] + [
            (r.vpidprev, r.vpid) for r in self.tables["vmp"]
        ]
        current_ids = {concept_id for _, concept_id in self.m.concepts}
        for code in {r.ws_id for r in self.tables["ground_truth"]} - {None}:
            frontier, visited, hops = {code}, {code}, 0
            while frontier and not frontier & current_ids:
                frontier = {
                    next_id for former_id, next_id in edges if former_id in frontier
                } - visited
                visited, hops = visited | frontier, hops + 1
            yield (
                (code, min(frontier & current_ids, key=int), hops)
                if frontier
                else (code, None, None)
            )

    def dictionary_duplicates(self):
        for key, rows in group_by(
            self.tables["vmp"], lambda r: (r.vtmid, text.match_name(r.nm))
        ).items():
            if len(rows) > 1:
                valid_count = sum(row.invalid is None for row in rows)
                yield *key, len(rows), valid_count, valid_count > 1

    def signature_collisions(self):
        for signature, rows in self.m.names_by_signature.items():
            if len(names := {row[3] for row in rows}) > 1:
                yield signature, len(names), len({row[1:3] for row in rows}), min(
                    names
                ), max(names)

    def dictionary_ingredients(self):
        return self.m.ingredients

    def unique_substance(self):
        return [
            (ingredient, *resolved)
            for ingredient, resolved in self.m.substances.items()
        ]

    def lookalike_ingredients(self):
        resolved = sorted(
            (ingredient, vtmid)
            for ingredient, (_, vtmid) in self.m.substances.items()
            if vtmid
        )
        return [
            (a, b, vtmid_a, vtmid_b, score)
            for (a, vtmid_a), (b, vtmid_b) in combinations(resolved, 2)
            if vtmid_a != vtmid_b and (score := scores.token_sort(a, b)) >= 90
        ]

    def normalise_synonyms(self):
        return [(t, text.apply_rewrites(t, rules.SYNONYMS)) for t in self.texts]

    def normalise_dose_forms(self):
        return [(t, text.apply_rewrites(t, rules.DOSE_FORMS)) for t in self.texts]

    def normalise_drug_names(self):
        return [
            (t, text.rename_drugs(t, self.tables["name_changes"])) for t in self.texts
        ]

    def normalise_quantities(self):
        return [
            (
                t,
                text.normalize_strength_separators(t),
                text.apply_rewrites(text.normalize_strength_separators(t), rules.UNITS),
            )
            for t in self.texts
        ]

    def prepare_descriptions(self):
        return [(*key, *self.m.prepare(*key)) for key in self.descriptions]

    def block_list(self):
        return [(t, text.blocked(t)) for t in self.texts]

    def token_signature(self):
        return [(t, text.signature(t)) for t in self.texts]

    def extract_strengths(self):
        return [(t, *self.m.strengths(t).values()) for t in self.match_texts]

    def ingredient_text(self):
        for t in self.match_texts:
            yield t, text.remove_stop_words(t, self.m.stop_words), self.m.stripped(
                t
            ), self.m.stripped(t) != ""

    def unknown_words(self):
        names = " ".join(
            name[3] for names in self.m.names_by_signature.values() for name in names
        )
        vocabulary = set(re.findall("[a-z]+", names)) | self.m.stop_words
        texts = [
            (self.m.prepare(*key)[1], count) for key, count in self.descriptions.items()
        ]
        occurrences = [
            (word, t, count)
            for t, count in texts
            for word in set(re.findall("[a-z]+", t)) - vocabulary
        ]
        return [
            (w, len(g), sum(x[2] for x in g), min(x[1] for x in g))
            for w, g in group_by(occurrences, lambda x: x[0]).items()
        ]

    def confusable_veto(self):
        return [
            (*pair, text.confusable(*pair)) for pair in self.pairs if None not in pair
        ]

    def required_term_veto(self):
        return [
            (*pair, text.qualifier_differs(*pair))
            for pair in self.pairs
            if None not in pair
        ]

    def numbers_agree(self):
        return [
            (*pair, *map(text.numbers, pair), text.agree(*pair))
            for pair in self.pairs
            if None not in pair
        ]

    def exact_match(self):
        return [row[:-1] for row in self.step_rows(self.m.exact)]

    def ingredient_join(self):
        for t in self.match_texts:
            for level, rows in group_by(
                self.m.fits(t), lambda row: row.id_level
            ).items():
                for concept_id, group in group_by(
                    filter_most_moieties(rows), lambda row: row.concept_id
                ).items():
                    yield t, level, concept_id, min(row.term for row in group), len(
                        get_moieties(group[0])
                    )

    def entity_match(self):
        return [
            (t, level, verdict.match_id)
            for t in self.match_texts
            for level in ("APID", "VPID")
            if (verdict := self.m.entity(t, level))
        ]

    def resolve_ingredients(self):
        return [(t, *self.m.resolution(t)) for t in self.match_texts if self.m.fits(t)]

    def ingredient_candidates(self):
        return [
            (t, *row)
            for t in self.match_texts
            for row in (self.m.candidates(t) if self.m.fits(t) else [(None,) * 3])
        ]

    def maximal_phrases(self):
        moieties = {
            moiety.lower() for row in self.m.parsed for moiety in get_moieties(row)
        }
        for t in self.match_texts:
            phrases = sorted(
                phrase for phrase in moieties if text.phrase_tokens_in_text(phrase, t)
            )
            yield t, phrases, sorted(text.maximal(phrases)), len(
                text.maximal(phrases)
            ) > 1

    def top_scoring_candidates(self):
        return [(t, *row) for t in self.match_texts for row in self.m.top_candidates(t)]

    def resolve_ties(self):
        return [
            (t, top[0][3], *self.m.tie(t))
            for t in self.match_texts
            if (top := self.m.top_candidates(t))
        ]

    def choose_candidate(self):
        return [
            (t, top[0][3], *self.m.choice(t))
            for t in self.match_texts
            if (top := self.m.top_candidates(t))
        ]

    def explain_choices(self):
        for t, score, _, decision, match_id, id_level in self.choose_candidate():
            level_counts = Counter(row[0] for row in self.m.top_candidates(t))
            _, resolved_level, _, term = self.m.tie(t)
            vpids = {
                self.m.parent("APID", row[1])
                for row in self.m.top_candidates(t)
                if row[0] == "APID"
            }
            via_apids = (
                level_counts["APID"] == 1
                or single_or_none(vpids)
                or single_or_none(self.m.parent("VPID", vpid) for vpid in vpids)
            )
            reason = {
                None: "fuzzy_linked_tied_confidence_score",
                "APID": "unique max confidence APID",
                "VPID": f"{'tied max confidence APID, ' if via_apids else ''}unique max confidence VPID",
                "VTMID": f"tied max confidence {'APID/' if via_apids else ''}VPID, unique max confidence VTMID",
            }[resolved_level]
            explanation = reason, term
            if decision == "substance_only":
                substance = self.m.concepts.get(("VTMID", match_id))
                explanation = (
                    "Strength mismatch so map to VTMID",
                    substance and substance.match_name,
                )
            yield t, score, match_id, id_level, level_counts["APID"], level_counts[
                "VPID"
            ], reason, *explanation

    def explain_keyword_rejects(self):
        candidates = self.m.level("VTMID") + self.m.level("VPID") + self.m.products
        for key, count in self.descriptions.items():
            t, reason = self.m.prepare(*key)[1], self.m.staged(*key)[1].reason
            diluents = [
                word for word in rules.DILUENTS if word in t and not t.startswith(word)
            ]
            if keywords := {
                "fuzzy_diluent_low_score": diluents,
                "fuzzy_x_free_low_score": ["free"],
            }.get(reason):
                ranked = sorted(
                    (
                        -scores.lite(t, c.match_name),
                        LEVEL_ORDER[c.id_level],
                        c.match_name,
                        int(c.concept_id),
                        c,
                    )
                    for c in candidates
                    if any(word in c.match_name for word in keywords)
                )
                nearest = (
                    (c.concept_id, c.id_level, c.match_name, -neg_score)
                    for neg_score, *_, c in ranked
                )
                yield *key, reason, count, *next(nearest, (None,) * 4)

    def dictionary_gaps(self):
        parent_tables = {"VPID": "vtm", "APID": "vmp"}
        parents = {
            level: group_by(self.tables[name], lambda r: r[0])
            for level, name in parent_tables.items()
        }
        parses, usable = (
            group_by(rows, lambda r: r[:2])
            for rows in (self.tables["parsed_products"], self.m.parsed)
        )
        for c in self.m.level("VPID") + self.m.level("APID"):
            parent_rows, concept_key = parents[c.id_level][c.parent_id], (
                c.concept_id,
                c.id_level,
            )
            issues = {
                "parent_missing": c.parent_id is not None and not parent_rows,
                "parent_invalid": any(row.invalid is not None for row in parent_rows),
                "unparsed": not parses[concept_key],
                "parse_unusable": parses[concept_key] and not usable[concept_key],
                "parse_repeated": len(usable[concept_key]) > 1,
                "parse_stale": any(
                    row.term.lower() != c.concept_name for row in usable[concept_key]
                ),
            }
            yield from (
                (c.id_level, c.concept_id, issue, c.concept_name)
                for issue, found in issues.items()
                if found
            )

    def catalog_store(self):
        source_a_keys = {
            row.key for row in self.rows if row.submission[0] == "source_a"
        }
        for key, count in self.descriptions.items():
            row = self.m.outcome_row(*key)
            yield *row, (
                "3" if row[-1] == VETO_REASON else "1" if key in source_a_keys else "2"
            ), count

    def repair_store(self):
        stored = group_by(self.tables["earlier_results"], lambda r: r[:2])
        valid_ids = {cid for _, cid in self.m.concepts}
        expected_keys = self.descriptions_of(
            {r[:2] for r in self.tables["earlier_responses"] if r.status == "success"}
        )
        for key in self.descriptions:
            issues = {
                "missing": key in expected_keys and not stored[key],
                "doubled": len(stored[key]) > 1,
                "withdrawn": [
                    r.reason is None and r.match_id not in valid_ids
                    for r in stored[key]
                ]
                == [True],
            }
            for issue in filter(issues.get, issues):
                yield *key, issue, len(stored[key]), *self.m.outcome_row(*key)[2:]

    def best_concept(self):
        return [
            (t, c.id_level, c.concept_id, c.match_name, s)
            for t in self.match_texts
            for s, c in self.m.best_concepts(t)
        ]

    def best_concept_with_keyword(self):
        for t in self.match_texts:
            diluents = [
                word for word in rules.DILUENTS if word in t and not t.startswith(word)
            ]
            for step, keywords in (
                ("diluent", diluents),
                ("free_from", ["free"] * (" free " in t)),
            ):
                matches = [
                    (s, c)
                    for s, c in self.m.close_concepts(t)
                    if any(word in c.match_name for word in keywords)
                ]
                for score, c in matches[:1]:
                    yield t, step, c.id_level, c.concept_id, c.match_name, score, text.agree(
                        t, c.match_name
                    )

    def diluent_step(self):
        return self.step_rows(self.m.diluent_step)

    def free_from_step(self):
        return self.step_rows(self.m.free_from_step)

    def linked_step(self):
        return self.step_rows(self.m.linked_step)

    def dictionary_step(self):
        return [
            (*row[:-1], self.m.dictionary_winner(row[0])[0])
            for row in self.step_rows(self.m.dictionary_step)
        ]

    def ingredient_step(self):
        return self.step_rows(self.m.ingredient_step)

    def score_ratio(self):
        return self.scored_pairs(scores.ratio, scores.partial_ratio)

    def score_tokens(self):
        return self.scored_pairs(
            scores.quick_ratio,
            scores.token_sort,
            scores.token_set,
            scores.partial_token_sort,
            scores.partial_token_set,
        )

    def score_weighted(self):
        return self.scored_pairs(scores.weighted, scores.lite, scores.weighted_unicode)

    def similarity_join(self):
        return self.close_names(scores.weighted, 91)

    def approx_similarity_join(self):
        return self.close_names(scores.token_sort, 90)

    def top_k_matches(self):
        names = {concept.match_name for concept in self.m.level("VPID")}
        for t in self.match_texts:
            ranked = sorted(
                (-score, name) for name in names if (score := scores.lite(t, name)) > 70
            )
            yield from (
                (t, rank, name, -neg_score)
                for rank, (neg_score, name) in enumerate(ranked[:5], 1)
            )

    def best_match(self):
        names = sorted({concept.match_name for concept in self.m.level("VTMID")})
        for t in self.stripped_texts:
            yield t, *max(
                ((name, scores.weighted(t, name)) for name in names),
                key=lambda p: p[1],
                default=(None, None),
            )

    def best_ingredient(self):
        return [(t, *self.m.best_ingredient(t)) for t in self.stripped_texts]

    def fuzzy_dedupe(self):
        entries = {
            (r.org_code, r.drug.lower())
            for r in self.tables["source_a"]
            if r.drug is not None
        }
        for hospital, hospital_entries in group_by(
            entries, lambda entry: entry[0]
        ).items():
            longest_first = sorted(
                (t for _, t in hospital_entries), key=lambda t: (-len(t), t)
            )
            for t in longest_first:
                yield hospital, t, next(
                    other
                    for other in longest_first
                    if other == t or scores.token_set(t, other) > 70
                )

    def description_clusters(self):
        clusters = {t: {t} for t in self.texts}
        for block in group_by(
            self.texts, lambda t: frozenset(text.numbers(t))
        ).values():
            for a, b in combinations(block, 2):
                if scores.token_sort(a, b) >= 95:
                    merged = clusters[a] | clusters[b]
                    clusters |= dict.fromkeys(merged, merged)
        return [(t, min(cluster), len(cluster)) for t, cluster in clusters.items()]

    def match_descriptions(self):
        return [self.m.outcome_row(*key) for key in self.descriptions]

    def preprocess_stage(self):
        return [
            (*row, "user_curated_list" if text.blocked(row[3]) else None)
            for row in self.prepare_descriptions()
        ]

    def exact_stage(self):
        for key in self.descriptions:
            stage, verdict = self.m.staged(*key)
            if stage != "preprocess":
                yield *key, *(verdict if stage == "exact" else Verdict())[:3]

    def entity_stage(self):
        for key in self.descriptions:
            stage, verdict = self.m.staged(*key)
            if stage == "entity":
                yield *key, *verdict, None
            elif stage == "fuzzy":
                yield *key, *Verdict(), len(self.m.candidates(self.m.prepare(*key)[1]))

    def fuzzy_stage(self):
        return [
            (*key, *self.m.staged(*key)[1])
            for key in self.descriptions
            if self.m.staged(*key)[0] == "fuzzy"
        ]

    def incremental_run(self):
        stored_keys = self.descriptions_of(self.finished)
        batch = sorted(
            self.descriptions_of(pack_next_batch(self.pending)) - stored_keys,
            key=key_order,
        )[:BATCH_SIZE]
        return [
            (*self.m.outcome_row(*key), "2" if stored_keys else "1") for key in batch
        ]

    def drain_queue(self):
        return [
            self.m.outcome_row(*key)
            for key in self.descriptions_of(self.pending)
            - self.descriptions_of(self.finished)
        ]

    def adhoc_run(self):
        keys = {
            row.key for row in self.rows if row.key and row.submission[0] == "source_a"
        }
        return [(*self.m.outcome_row(*key), "1") for key in keys]

    def code_prescriptions(self):
        for row in self.rows:
            yield row.submission[0], row.record.record_id, row.submission[1], *(
                self.m.outcome(*row.key) if row.key else Verdict()
            )

    def outcome_funnel(self):
        for (step, reason), keys in group_by(
            self.descriptions, lambda key: self.m.outcome(*key)[2:]
        ).items():
            row_count = sum(self.descriptions[key] for key in keys)
            yield step or reason, not reason, len(keys), row_count, len(keys) / len(
                self.descriptions
            ), row_count / self.descriptions.total()

    def hospital_coverage(self):
        for hospital, rows in group_by(
            self.rows, lambda row: row.record.org_code
        ).items():
            matched = [
                row.key for row in rows if row.key and self.m.outcome(*row.key).match_id
            ]
            yield hospital, len(rows), len(matched), len(
                {row.key for row in rows} - {None}
            ), len(set(matched)), len(matched) / len(rows)

    def substance_usage(self):
        def get_group_key(row):
            entry = self.m.catalog.get(self.m.outcome(*row.key).match_id)
            return entry and entry.vtmid, row.record.prescribed_at.date().replace(day=1)

        for (vtmid, month), rows in group_by(
            (r for r in self.rows if r.key and r.record.prescribed_at), get_group_key
        ).items():
            if vtmid:
                records = {(row.submission[0], row.record.record_id) for row in rows}
                hospitals = {row.record.org_code for row in rows} - {None}
                yield vtmid, month, self.m.catalog[vtmid].concept_name, len(
                    records
                ), len(hospitals)

    def audit_matches(self):
        for key in self.descriptions:
            verdict = self.m.outcome(*key)
            concept = self.m.concepts.get((verdict.id_level, verdict.match_id))
            if concept and concept.id_level != "VTMID":
                pair = self.m.prepare(*key)[1], concept.match_name
                if any(
                    flags := (
                        text.confusable(*pair),
                        text.qualifier_differs(*pair),
                        not text.agree(*pair),
                    )
                ):
                    yield *key, verdict.match_id, verdict.match_level, *flags

    def form_conflicts(self):
        for description, keys in group_by(
            self.descriptions, lambda key: key[0]
        ).items():
            ids = [self.m.outcome(*key).match_id for key in keys]
            if len(set(ids)) > 1:
                yield description, len(ids), len(set(ids) - {None}), ids.count(None)

    def review_worklist(self):
        unreviewed = set(self.descriptions) - {
            r[:2] for r in self.tables["reviewed_matches"]
        }
        for (step, reason), keys in group_by(
            unreviewed, lambda key: self.m.outcome(*key)[2:]
        ).items():
            for rank, key in enumerate(
                sorted(keys, key=lambda key: (-self.descriptions[key], key_order(key)))[
                    :100
                ],
                1,
            ):
                yield step or reason, rank, *key, self.m.outcome(
                    *key
                ).match_id, self.descriptions[key]

    def review_veto(self):
        in_use = {
            mapping: verdict
            for mapping, verdict in self.m.verdicts.items()
            if mapping[:2] in self.descriptions
        }
        return [
            (*mapping, verdict == 4, self.descriptions[mapping[:2]])
            for mapping, verdict in in_use.items()
            if verdict >= 3
        ]

    def review_summary(self):
        outcomes = [
            (key, self.m.outcome(*key, reviewed=False)) for key in self.descriptions
        ]
        for step, matches in group_by(
            outcomes, lambda pair: pair[1].match_level
        ).items():
            if step:
                verdicts = Counter(
                    self.m.verdicts.get((*key, match.match_id))
                    for key, match in matches
                )
                reviewed = len(matches) - verdicts[None]
                yield step, len(matches), reviewed, *(
                    verdicts[n] for n in (1, 2, 3, 4)
                ), reviewed / len(matches)

    def threshold_sweep(self):
        labelled_pairs = [
            ((r.description, r.match_term), r.score.strip(" "))
            for r in self.tables["reviewed_matches"]
            if None not in (r.description, r.match_term, r.score)
            and r.score.strip(" ") in ("1", "2", "3")
        ]
        negatives = {pair for pair, verdict in labelled_pairs if verdict == "3"}
        scored = {pair: scores.weighted(*pair) for pair, _ in labelled_pairs}
        for threshold in range(101):
            accepted = {pair for pair, score in scored.items() if score >= threshold}
            tp = len(accepted - negatives)
            num_positives = len(scored) - len(negatives)
            yield threshold, len(accepted), tp, (
                tp / len(accepted) if accepted else None
            ), (tp / num_positives if num_positives else None)

    def label_ground_truth(self):
        for row in self.tables["ground_truth"]:
            entry = self.m.catalog.get(row.ws_id)
            yield *row, *(
                (entry.catalog_level, entry.concept_name, entry.current_id)
                if entry
                else (None,) * 3
            )

    def join_ground_truth(self):
        ground_truth = group_by(
            self.tables["ground_truth"], lambda row: text.lower(row.description)
        )
        for key in self.descriptions:
            match = self.m.outcome(*key)
            for code in (
                ({row.ws_id for row in ground_truth[key[0]]} - {None} or {None})
                if match.match_id
                else ()
            ):
                expected = self.m.catalog.get(code)
                actual = self.m.catalog.get(match.match_id)
                if expected is None:
                    mismatch = "no_truth" if code is None else "unknown_truth"
                elif expected.current_id == match.match_id:
                    mismatch = "none"
                else:
                    mismatch = (
                        "same_substance"
                        if actual and actual.vtmid and actual.vtmid == expected.vtmid
                        else "different"
                    )
                yield *key, code, *match[
                    :3
                ], expected and expected.catalog_level, mismatch

    def accuracy_summary(self):
        return [
            (*group, count)
            for group, count in Counter(
                row[4:] for row in self.join_ground_truth()
            ).items()
        ]


class ExpectedStoreResults(Feeds):
    """Expected output rows for jobs that require a pre-populated store or a streaming source."""

    def apply_reviews(self):
        vetoed = [
            key
            for key in self.descriptions
            if self.m.outcome(*key).reason == VETO_REASON
        ]
        return [
            (*key, *self.m.outcome(*key, reviewed=False)[:3], VETO_REASON)
            for key in vetoed
        ]

    def stream_match_descriptions(self):
        return [
            self.m.outcome_row(*row[:2]) for row in self.stream_description_register()
        ]

    def stream_description_register(self):
        rows = [row for row in self.rows if row.key and row.submission[0] == "source_b"]
        for key, group in group_by(rows, lambda row: row.key).items():
            timestamps = [row.record.received_at for row in group]
            yield *key, min(timestamps), max(timestamps), len(timestamps)

    def stream_daily_coverage(self):
        stored_keys = self.descriptions_of(
            {submission for submission in self.finished if submission[0] == "source_b"}
        )
        rows = [row for row in self.rows if row.submission[0] == "source_b"]
        for day, group in group_by(
            rows,
            lambda row: row.record.prescribed_at and row.record.prescribed_at.date(),
        ).items():
            is_matched = [
                self.m.outcome(*row.key).reason is None
                for row in group
                if row.key in stored_keys
            ]
            null_count = sum(row.key is None for row in group)
            yield day, is_matched.count(True), is_matched.count(False), len(
                group
            ) - len(is_matched) - null_count, null_count

    def stream_request_backlog(self):
        logs = group_by(self.tables["responses"], lambda r: r[:2])
        return [
            (*s, size, max((r.run_date for r in logs[s]), default=None))
            for s, size in self.pending.items()
        ]
