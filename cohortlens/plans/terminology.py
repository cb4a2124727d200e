"""Build flat code lists from the rule library and the concept graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortlens.functions.expressions import is_in
from cohortlens.operators.frames import summarise, union
from cohortlens.operators.graph import find_reachable_nodes
from cohortlens.study import CLINICAL_CATEGORIES, DRUG_CATEGORIES

# Clinical rule types that match the concept itself, match its descendants, or exclude their matches.
_SELF_RULE_TYPES = ("self", "subtree", "minus_self", "minus_subtree")
_DESCENDANT_RULE_TYPES = ("descendants", "subtree", "minus_subtree")
_EXCLUSION_RULE_TYPES = ("minus_self", "minus_subtree")


def select_rules(code_rules: DataFrame, categories: Sequence[str] | None) -> DataFrame:
    """Select the rules for `categories` (all rules if None), renaming `condition_name` to `category`."""
    rules = code_rules.withColumnRenamed("condition_name", "category")
    return rules if categories is None else rules.where(is_in("category", categories))


def clinical_rules(
    code_rules: DataFrame, categories: Sequence[str] | None = CLINICAL_CATEGORIES
) -> DataFrame:
    """Return the valid concept inclusion and exclusion rules."""
    is_clinical_rule = is_in(
        "element", sorted({*_SELF_RULE_TYPES, *_DESCENDANT_RULE_TYPES})
    )
    valid_rules = select_rules(code_rules, categories).where(
        f"{is_clinical_rule} AND concept_id IS NOT NULL"
    )
    return valid_rules.selectExpr("condition_id", "category", "element", "concept_id")


def hierarchy(concept_links: DataFrame) -> DataFrame:
    """Return the is-a links from `child_id` to `parent_id`."""
    return concept_links.where("link_type = 'is_a'").drop("link_type")


def downward_edges(concept_links: DataFrame) -> DataFrame:
    """Return the is-a links as edges from parent (`source`) to child (`target`)."""
    return hierarchy(concept_links).selectExpr(
        "parent_id AS source", "child_id AS target"
    )


def ancestors(concept_links: DataFrame) -> DataFrame:
    """Return the transitive closure (`concept_id`, `ancestor_id`, `distance`). A concept in a cycle is its own ancestor."""
    edges = hierarchy(concept_links).selectExpr(
        "child_id AS source", "parent_id AS target"
    )
    children = edges.selectExpr("source", "source AS concept_id").distinct()
    return find_reachable_nodes(edges, children).withColumnRenamed(
        "node", "ancestor_id"
    )


def expand_rules(
    rules: DataFrame, concept_links: DataFrame, keys: Sequence[str] = ("category",)
) -> DataFrame:
    """Expand each key's rules into the distinct `concept_id` values that are included and not excluded."""
    excluded_expr = f"{is_in('element', _EXCLUSION_RULE_TYPES)} AS excluded"
    direct = rules.where(is_in("element", _SELF_RULE_TYPES)).selectExpr(
        *keys, "concept_id", excluded_expr
    )
    roots = rules.where(is_in("element", _DESCENDANT_RULE_TYPES)).selectExpr(
        *keys, "concept_id AS source", excluded_expr
    )
    edges = downward_edges(concept_links)
    descendants = find_reachable_nodes(edges, roots.distinct()).selectExpr(
        *keys, "node AS concept_id", "excluded"
    )
    concepts = summarise(
        direct.unionByName(descendants),
        [*keys, "concept_id"],
        excluded="bool_or(excluded)",
    )
    return concepts.where("NOT excluded").drop("excluded")


def concept_codes(code_rules: DataFrame, concept_links: DataFrame) -> DataFrame:
    """Return the study's clinical code list as (`category`, `concept_id`)."""
    return expand_rules(clinical_rules(code_rules), concept_links)


def drug_codes(code_rules: DataFrame, concept_links: DataFrame) -> DataFrame:
    """Return the study's two drug code lists as (`code_list`, `category`, `code`, `description`).

    The 'vendor' list contains case-sensitive codes specific to one record system. The 'product' list contains
    every product with an ingredient in the drug class, so a combination inhaler appears in several classes.
    """
    rules = select_rules(code_rules, DRUG_CATEGORIES)
    vendor_codes = rules.where(
        "element = 'vendor' AND rtrim(vendor_code) != ''"
    ).selectExpr(
        "'vendor' AS code_list", "category", "rtrim(vendor_code) AS code", "description"
    )
    ingredients = (
        rules.where("element = 'ingredient'")
        .selectExpr("category", "concept_id AS parent_id")
        .distinct()
    )
    product_codes = (
        concept_links.where("link_type = 'has_ingredient'")
        .join(ingredients, "parent_id")
        .selectExpr("'product' AS code_list", "category", "string(child_id) AS code")
    )
    return summarise(
        union([vendor_codes, product_codes]),
        ["code_list", "category", "code"],
        description="min(description)",
    )


def with_labels(
    codes: DataFrame, code_rules: DataFrame, concept_terms: DataFrame
) -> DataFrame:
    """Add the category's `condition_id` and the concept's first preferred `term` in sort order, else its first synonym."""
    condition_ids = summarise(
        select_rules(code_rules, None), ["category"], condition_id="min(condition_id)"
    )
    preferred, synonym = (
        f"min(term) FILTER (WHERE term_type = '{term_type}')"
        for term_type in ("preferred", "synonym")
    )
    terms = summarise(
        concept_terms, ["concept_id"], term=f"coalesce({preferred}, {synonym})"
    )
    return codes.join(condition_ids, "category").join(terms, "concept_id", "left")


def labelled_code_lists(
    code_rules: DataFrame, concept_links: DataFrame, concept_terms: DataFrame
) -> DataFrame:
    """Return the concept, vendor and product lists as (`code_list`, `category`, `code`, `condition_id`, `term`)."""
    concepts = concept_codes(code_rules, concept_links).selectExpr(
        "*", "'concept' AS code_list", "string(concept_id) AS code"
    )
    drugs = drug_codes(code_rules, concept_links).selectExpr(
        "*", "if(code_list = 'product', bigint(code), NULL) AS concept_id"
    )
    return with_labels(union([concepts, drugs]), code_rules, concept_terms).selectExpr(
        "code_list",
        "category",
        "code",
        "condition_id",
        "coalesce(term, description) AS term",
    )
