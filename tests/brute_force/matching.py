"""Brute-force reference implementation of the dictionary views and matching steps."""

import re
from collections import Counter, defaultdict, namedtuple
from functools import cache, cached_property
from pathlib import Path

import pyarrow.parquet as pq

from termlink import rules
from tests.brute_force import scores, text

Concept = namedtuple("Concept", "id_level concept_id concept_name match_name parent_id")
Verdict = namedtuple(
    "Verdict", "match_id id_level match_level reason", defaults=(None,) * 4
)
Entry = namedtuple("Entry", "catalog_level current_id concept_name vtmid")

LEVEL_ORDER = {"VTMID": 0, "APID": 1, "VPID": 2}
VETO_REASON = "mapping to an incorrect medication"


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def single_or_none(values):
    values = set(values) - {None}
    return values.pop() if len(values) == 1 else None


def get_moieties(row):
    return [
        m
        for m in (row.moiety, row.moiety_2, row.moiety_3, row.moiety_4, row.moiety_5)
        if m is not None
    ]


def filter_most_moieties(rows):
    max_count = max((len(get_moieties(row)) for row in rows), default=0)
    return [row for row in rows if len(get_moieties(row)) == max_count]


class ParquetTables(dict):
    """Lazily load the Parquet tables in a directory as lists of named tuples, keyed by table name."""

    def __init__(self, path, **overrides):
        super().__init__(overrides)
        self.path = Path(path)

    def __missing__(self, name):
        table = pq.read_table(self.path / f"{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        return self.setdefault(
            name, [row_type(**values) for values in table.to_pylist()]
        )


class ReferenceMatcher:
    def __init__(self, tables):
        self.tables = tables

    def valid(self, name):
        return [row for row in self.tables[name] if row.invalid is None]

    @cached_property
    def concepts(self):
        rows = [("VTMID", r.vtmid, r.nm, None) for r in self.valid("vtm")]
        rows += [("VPID", r.vpid, r.nm, r.vtmid) for r in self.valid("vmp")]
        rows += [("APID", r.apid, r.nm, r.vpid) for r in self.valid("amp")]
        return {
            (lvl, cid): Concept(lvl, cid, nm.lower(), text.match_name(nm), parent)
            for lvl, cid, nm, parent in rows
        }

    @cache
    def level(self, id_level):
        return [
            concept
            for concept in self.concepts.values()
            if concept.id_level == id_level
        ]

    def parent(self, id_level, concept_id):
        concept = self.concepts.get((id_level, concept_id))
        return concept and concept.parent_id

    @cached_property
    def former_names(self):
        rows = [("VPID", r.vpid, r.nmprev) for r in self.valid("vmp")] + [
            ("APID", r.apid, r.nm_prev) for r in self.valid("amp")
        ]
        normalized = [
            (level, cid, text.match_name(name))
            for level, cid, name in rows
            if name is not None
        ]
        return [row for row in normalized if row[2] not in rules.MISLEADING_NAMES]

    @cached_property
    def products(self):
        by_name = group_by(self.level("APID"), lambda c: c.concept_name)
        return [
            min(group, key=lambda c: int(c.concept_id)) for group in by_name.values()
        ]

    @cached_property
    def parsed(self):
        invalid_keys = {
            (level, r[0])
            for level, name in (("VPID", "vmp"), ("APID", "amp"))
            for r in self.tables[name]
            if r.invalid is not None
        }
        return [
            row
            for row in self.tables["parsed_products"]
            if row.id_level in ("VPID", "APID")
            and (row.id_level, row.concept_id) not in invalid_keys
            if row.moiety is not None and row.moiety.lower() not in rules.FLAVOURS
        ]

    @cached_property
    def parsed_products(self):
        by_parse = group_by(
            (row for row in self.parsed if row.id_level == "APID"), lambda row: row[2:]
        )
        return {
            min(group, key=lambda row: int(row.concept_id))
            for group in by_parse.values()
        }

    @cached_property
    def lifts(self):
        counts = Counter(c.match_name for c in self.level("APID"))
        lifts = {}
        for c in self.level("APID"):
            generic = self.concepts.get(("VPID", c.parent_id))
            use_generic = (
                counts[c.match_name] > 1
                or generic
                and generic.match_name == c.match_name
            )
            lifts[c.concept_id] = (
                counts[c.match_name],
                *((c.parent_id, "VPID") if use_generic else (c.concept_id, "APID")),
            )
        return lifts

    @cached_property
    def catalog(self):
        def get_substance_id(vpid):
            vtmid = self.parent("VPID", vpid)
            return vtmid if ("VTMID", vtmid) in self.concepts else None

        entries = [
            (r.vtmidprev, Entry("VTM", r.vtmid, r.nm.lower(), r.vtmid))
            for r in self.valid("vtm")
        ]
        entries += [
            (r.vpidprev, Entry("VMP", r.vpid, r.nm.lower(), get_substance_id(r.vpid)))
            for r in self.valid("vmp")
        ]
        entries += [
            (None, Entry("AMP", r.apid, r.nm.lower(), get_substance_id(r.vpid)))
            for r in self.valid("amp")
        ]
        entries.sort(key=lambda pair: -int(pair[1].current_id))
        return {former_id: e for former_id, e in entries if former_id is not None} | {
            e.current_id: e for _, e in entries
        }

    @cached_property
    def stop_words(self):
        words = {r.entry.lower() for r in self.tables["vocabulary"]} | set(
            rules.FILLER_WORDS + rules.FLAVOURS
        )
        words |= {
            token
            for word in words
            if re.search("[-/]", word)
            for token in re.split("[-/ ]", word)
            if token
        }
        return {word + suffix for word in words for suffix in ("", "s", "es")}

    @cached_property
    def ingredients(self):
        sources = [
            (row.id_level, row.concept_id, " ".join(get_moieties(row)))
            for row in self.parsed
        ]
        parsed_keys = {source[:2] for source in sources}
        unparsed = [
            c for c in self.level("VPID") + self.products if c[:2] not in parsed_keys
        ]
        sources += [
            (*c[:2], text.remove_stop_words(c.match_name, self.stop_words))
            for c in unparsed
        ]
        vpid_by_apid = {c.concept_id: c.parent_id for c in self.products}
        rows = set()
        for level, cid, source_text in sources:
            vtm = self.concepts.get(
                (
                    "VTMID",
                    self.parent(
                        "VPID", cid if level == "VPID" else vpid_by_apid.get(cid)
                    ),
                )
            )
            ingredient = text.remove_bracketed_text(
                text.QUANTITY_PATTERN.sub("", source_text).strip(" ")
            )
            rows.add(
                (level, cid, ingredient, vtm and vtm.concept_id, vtm and vtm.match_name)
            )
        return rows

    @cached_property
    def substances(self):
        resolved = {}
        for ingredient, rows in group_by(self.ingredients, lambda row: row[2]).items():
            count = len({row[4] for row in rows} - {None})
            resolved[ingredient] = count, (
                min((row[3] for row in rows if row[3]), key=int) if count == 1 else None
            )
        return resolved

    @cache
    def prepare(self, description, form):
        return text.prepare(description, form, self.tables["name_changes"])

    def strengths(self, match_text):
        return text.strengths(
            match_text,
            [r.entry.lower() for r in self.tables["vocabulary"] if r.kind == "form"],
        )

    def stripped(self, match_text):
        return text.QUANTITY_PATTERN.sub(
            "", text.remove_stop_words(match_text, self.stop_words)
        )

    @cached_property
    def names_by_signature(self):
        names = [
            (False, c.id_level, c.concept_id, c.match_name)
            for c in self.concepts.values()
        ]
        return group_by(
            names + [(True, *row) for row in self.former_names],
            lambda name: text.signature(name[3]),
        )

    def exact(self, match_text):
        if names := self.names_by_signature.get(text.signature(match_text)):
            is_former, level, cid, _ = min(
                names, key=lambda n: (n[0], LEVEL_ORDER[n[1]], n[3], int(n[2]))
            )
            return Verdict(
                cid, level, "exact_by_prev_name" if is_former else "exact_by_name"
            )
        return None

    @cache
    def fits(self, match_text):
        return [
            row
            for row in self.parsed
            if text.phrase_tokens_in_text(row.moiety, match_text)
            and all(
                text.phrase_tokens_in_text(m, match_text) for m in get_moieties(row)
            )
            if not text.confusable(match_text, row.term)
            and not text.qualifier_differs(match_text, row.term)
        ]

    def entity(self, match_text, id_level):
        rows = [
            row
            for row in self.fits(match_text)
            if row.id_level == id_level
            and all(
                p is None or text.phrase_tokens_in_text(p, match_text)
                for p in (row.site, row.doseform)
            )
        ]
        strengths = {
            field: value
            for field, value in self.strengths(match_text).items()
            if value is not None
        }
        rows = [
            row
            for row in filter_most_moieties(rows)
            if strengths and strengths.items() <= row._asdict().items()
        ]
        return (
            Verdict(rows[0].concept_id, id_level, "entity") if len(rows) == 1 else None
        )

    def resolution(self, match_text):
        matches = filter_most_moieties(self.fits(match_text))
        if not matches:
            return None, None
        if len(get_moieties(matches[0])) > 1:
            return "multiple", None
        moieties = {row.moiety.lower() for row in matches}
        non_diluents = moieties - set(rules.DILUENTS)
        longest = text.maximal(
            {m for m in non_diluents if m in text.remove_bracketed_text(match_text)}
        )
        options = (
            ("single", moieties),
            ("without_diluent", non_diluents),
            ("longest", longest),
        )
        return next(
            (
                (rule, single_or_none(names))
                for rule, names in options
                if len(names) == 1
            ),
            ("rejected", None),
        )

    def candidates(self, match_text):
        resolution, ingredient = self.resolution(match_text)
        matches = [
            row
            for row in filter_most_moieties(self.fits(match_text))
            if resolution == "multiple" or row.moiety.lower() == ingredient
            if row.id_level == "VPID" or row in self.parsed_products
        ]
        return [
            (*key, min(r.term for r in rows))
            for key, rows in group_by(
                matches, lambda r: (r.id_level, r.concept_id)
            ).items()
        ]

    @cache
    def top_candidates(self, match_text):
        scored = [
            (*candidate, scores.weighted(match_text, candidate[2]))
            for candidate in self.candidates(match_text)
        ]
        return [row for row in scored if row[3] == max(other[3] for other in scored)]

    def tie(self, match_text):
        """Resolve ties among the top candidates and return (match_id, id_level, vtmid, term)."""
        for level in ("APID", "VPID"):
            rows = [row for row in self.top_candidates(match_text) if row[0] == level]
            vpids = [
                self.parent("APID", row[1]) if level == "APID" else row[1]
                for row in rows
            ]
            vtmid = single_or_none(self.parent("VPID", vpid) for vpid in vpids)
            for match in (
                (single_or_none(row[1] for row in rows), level),
                (single_or_none(vpids), "VPID"),
                (vtmid, "VTMID"),
            ):
                if match[0]:
                    return *match, vtmid, min(row[2] for row in rows)
        return None, None, None, None

    def choice(self, match_text):
        """Return (numbers_match, decision, match_id, id_level) for a text that has candidates."""
        match_id, id_level, vtmid, term = self.tie(match_text)
        if match_id is None:
            return None, "tied", None, None
        if vtmid and not text.agree(match_text, term):
            return False, "substance_only", vtmid, "VTMID"
        return text.agree(match_text, term), "kept", match_id, id_level

    @cache
    def close_concepts(self, match_text):
        """Return (score, concept) pairs scoring at least 91, in descending score order."""
        candidates = self.level("VTMID") + self.level("VPID") + self.products
        scored = [
            (score, c)
            for c in candidates
            if (score := scores.lite(match_text, c.match_name)) >= 91
        ]
        return sorted(
            scored,
            key=lambda p: (
                -p[0],
                LEVEL_ORDER[p[1].id_level],
                p[1].match_name,
                int(p[1].concept_id),
            ),
        )

    def best_concepts(self, match_text):
        by_level = group_by(
            self.close_concepts(match_text), lambda pair: pair[1].id_level
        )
        return [
            by_level[level][0]
            for level in ("VTMID", "VPID", "APID")
            if level in by_level
        ]

    def keyword_step(self, match_text, keywords, min_score, step):
        for score, concept in self.close_concepts(match_text) if keywords else ():
            if score >= min_score and any(
                keyword in concept.match_name for keyword in keywords
            ):
                return Verdict(concept.concept_id, concept.id_level, step)
        return Verdict(reason=f"{step}_low_score") if keywords else None

    def diluent_step(self, match_text):
        diluents = [
            word
            for word in rules.DILUENTS
            if word in match_text and not match_text.startswith(word)
        ]
        return self.keyword_step(match_text, diluents, 98, "fuzzy_diluent")

    def free_from_step(self, match_text):
        return self.keyword_step(
            match_text, ["free"] * (" free " in match_text), 95, "fuzzy_x_free"
        )

    def linked_step(self, match_text):
        if not self.top_candidates(match_text):
            return None
        for score, concept in self.best_concepts(match_text):
            if (
                concept.id_level == "VTMID"
                and score >= 95
                and text.agree(match_text, concept.match_name)
            ):
                return Verdict(concept.concept_id, "VTMID", "fuzzy_linked_vtm")
        numbers_match, decision, match_id, id_level = self.choice(match_text)
        if decision == "tied":
            return Verdict(reason="fuzzy_linked_tied_confidence_score")
        if self.top_candidates(match_text)[0][3] > 70 and (
            numbers_match or id_level == "VTMID"
        ):
            return Verdict(match_id, id_level, "fuzzy_linked")
        return None

    def dictionary_winner(self, match_text):
        return next(
            (
                pair
                for pair in self.best_concepts(match_text)
                if text.agree(match_text, pair[1].match_name)
            ),
            None,
        )

    def dictionary_step(self, match_text):
        best_match = self.dictionary_winner(match_text)
        return best_match and Verdict(
            best_match[1].concept_id, best_match[1].id_level, "fuzzy_non_linked"
        )

    @cache
    def best_ingredient(self, stripped_text):
        scored = [
            (ingredient, scores.token_sort(stripped_text, ingredient))
            for ingredient in sorted(self.substances)
        ]
        return max(scored, key=lambda pair: pair[1], default=(None, None))

    def ingredient_step(self, match_text):
        if not self.stripped(match_text):
            return Verdict(reason="fuzzy_moiety_no_moieties")
        ingredient, score = self.best_ingredient(self.stripped(match_text))
        if ingredient is None or self.substances[ingredient][1] is None:
            return Verdict(reason="fuzzy_moiety_no_unique_vtm")
        if score < 90:
            return Verdict(reason="fuzzy_moiety_low_score")
        return Verdict(self.substances[ingredient][1], "VTMID", "fuzzy_moiety_vtm")

    @cache
    def staged(self, description, form):
        """Return the stage that resolves a description and its verdict, before generic roll-up and review."""
        base_text, match_text = self.prepare(description, form)
        if text.blocked(match_text):
            return "preprocess", Verdict(reason="user_curated_list")
        if verdict := self.exact(match_text) or self.exact(base_text):
            return "exact", verdict
        if verdict := self.entity(match_text, "APID") or self.entity(
            match_text, "VPID"
        ):
            return "entity", verdict
        if self.resolution(match_text)[0] == "rejected":
            return "entity", Verdict(reason="entity_partial_no_unique_moiety")
        steps = (
            self.diluent_step,
            self.free_from_step,
            self.linked_step,
            self.dictionary_step,
            self.ingredient_step,
        )
        return "fuzzy", next(filter(None, (step(match_text) for step in steps)))

    @cached_property
    def verdicts(self):
        max_scores = defaultdict(int)
        for r in self.tables["reviewed_matches"]:
            if r.match_id is not None and (r.score or "").strip(" ") in (
                "1",
                "2",
                "3",
                "4",
            ):
                max_scores[r[:3]] = max(max_scores[r[:3]], int(r.score))
        return dict(max_scores)

    def outcome(self, description, form, reviewed=True):
        verdict = self.staged(description, form)[1]
        if verdict.id_level == "APID" and verdict.match_id in self.lifts:
            verdict = Verdict(*self.lifts[verdict.match_id][1:], verdict.match_level)
        if (
            reviewed
            and self.verdicts.get((description, form, verdict.match_id), 0) >= 3
        ):
            return Verdict(reason=VETO_REASON)
        return verdict

    def outcome_row(self, description, form):
        verdict = self.outcome(description, form)
        concept = self.concepts.get((verdict.id_level, verdict.match_id))
        return (
            description,
            form,
            verdict.match_id,
            concept and concept.concept_name,
            *verdict[1:],
        )
