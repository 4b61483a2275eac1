"""Test the co-author network jobs against brute-force reference implementations."""

import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from paperlake.network import links
from paperlake.network.authorships import Network
from paperlake.network.communities import GroupGraph, detect_communities
from paperlake.network.persons import resolve_persons
from tests import plain
from tests.support import assert_same_rows, make_papers_df, collect_rows, settings


def get_author_lists(capture):
    return list(filter(None, map(plain.authors_of, capture.table("stored_papers"))))


def build_adjacency(author_lists):
    neighbours = defaultdict(set)
    for authors in author_lists:
        for author in authors:
            neighbours[author].update(authors)
    return neighbours


def bfs_distances(origin, neighbours):
    distances, queue = {origin: 0}, [origin]
    for author in queue:
        for neighbour in neighbours[author]:
            if neighbour not in distances:
                distances[neighbour] = distances[author] + 1
                queue.append(neighbour)
    return distances


def get_component_labels(author_lists):
    neighbours = build_adjacency(author_lists)
    labels = {}
    for author in sorted(neighbours):
        if author not in labels:
            labels |= dict.fromkeys(bfs_distances(author, neighbours), author)
    return labels


def modularity(author_lists, labels):
    internal_weight, volumes = 0, Counter()
    for authors in (authors for authors in author_lists if len(authors) > 1):
        counts = Counter(labels[author] for author in authors)
        internal_weight += sum(count * (count - 1) for count in counts.values()) / (
            len(authors) - 1
        )
        volumes.update(counts)
    total = volumes.total()
    return internal_weight / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def create_papers_from_author_lists(spark, author_lists):
    return make_papers_df(spark, [{"authors": authors} for authors in author_lists])


def test_components(capture):
    labels = get_component_labels(get_author_lists(capture))
    sizes = Counter(labels.values())
    expected = [
        {"author": a, "component": c, "component_size": sizes[c]}
        for a, c in labels.items()
    ]
    assert_same_rows(capture.result("coauthor_components"), expected)


def test_long_chain_forms_one_component(spark, strained):
    chain_df = create_papers_from_author_lists(
        spark, [[f"a{i}", f"a{i + 1}"] for i in range(300)]
    )
    result_df = (
        links.components(chain_df).select("component", "component_size").distinct()
    )
    assert collect_rows(result_df) == [{"component": "a0", "component_size": 301}]


def test_large_one_off_author_list_generates_no_pairs(spark):
    authors = [f"member {i}" for i in range(30_000)]
    (pair,) = collect_rows(
        links.find_repeat_coauthors(
            create_papers_from_author_lists(spark, [authors, authors[:2]])
        )
    )
    assert (pair["author_a"], pair["author_b"], pair["paper_count"]) == (
        *authors[:2],
        2,
    )
    assert pair["strength"] == pytest.approx(1 + 1 / 29_999)


def test_distances(capture):
    author_lists = get_author_lists(capture)
    paper_counts = Counter(author for authors in author_lists for author in authors)
    neighbours = build_adjacency(author_lists)
    distances = (
        bfs_distances(
            min(paper_counts, key=lambda a: (-paper_counts[a], a)), neighbours
        )
        if paper_counts
        else {}
    )

    def get_predecessor(author):
        predecessors = (
            other
            for other in neighbours[author]
            if distances[other] < distances[author]
        )
        return min(predecessors, default=None) if author in distances else None

    expected = [
        {"author": a, "distance": distances.get(a), "via": get_predecessor(a)}
        for a in paper_counts
    ]
    assert_same_rows(capture.result("collaboration_distance"), expected)


def test_distances_from_explicit_origin(spark):
    result_df = links.compute_author_distances(
        create_papers_from_author_lists(spark, [["a", "b"], ["b", "c"], ["d"]]),
        origin="c",
    )
    assert {row.author: row.distance for row in result_df.collect()} == dict(
        a=2, b=1, c=0, d=None
    )


def test_influence(capture):
    author_lists = get_author_lists(capture)
    paper_counts = Counter(author for authors in author_lists for author in authors)
    scores = dict.fromkeys(paper_counts, 1.0)
    for _ in range(80):
        next_scores = dict.fromkeys(paper_counts, 0.15)
        for authors in author_lists:
            contribution = sum(
                scores[author] / paper_counts[author] for author in authors
            ) / len(authors)
            for author in authors:
                next_scores[author] += 0.85 * contribution
        scores = next_scores
    result = capture.result("author_influence")
    assert {row["author"]: row["paper_count"] for row in result} == paper_counts
    assert {row["author"]: row["score"] for row in result} == pytest.approx(
        scores, rel=0.01
    )


def test_communities(capture):
    author_lists = get_author_lists(capture)
    result = capture.result("research_communities")
    components = get_component_labels(author_lists)
    members = defaultdict(list)
    for row in result:
        members[row["community"]].append(row["author"])
    assert sorted(row["author"] for row in result) == sorted(components)
    assert all(
        row["community_size"] == len(members[row["community"]]) for row in result
    )
    for label, authors in members.items():
        assert label == min(authors)
        assert len({components[author] for author in authors}) == 1
    if len(author_lists) >= 1000:
        assert (
            modularity(
                author_lists, {row["author"]: row["community"] for row in result}
            )
            >= 0.7
        )


def test_communities_are_unaffected_by_hub_author_and_partitioning(spark):
    cliques = [[f"{prefix}{i}" for i in range(5)] for prefix in "abcdef"]
    author_lists = [
        clique[:skip] + clique[skip + 1 :] + ["hub"]
        for clique in cliques
        for skip in range(5)
    ]
    papers_df = create_papers_from_author_lists(spark, author_lists)
    result = collect_rows(detect_communities(papers_df))
    labels = {row["author"]: row["community"] for row in result}
    assert [{labels[name] for name in clique} for clique in cliques] == [
        {c[0]} for c in cliques
    ]
    assert_same_rows(collect_rows(detect_communities(papers_df.repartition(7))), result)


def test_communities_stage_each_edge_once_with_integer_ids(spark, stages):
    author_lists = [["d", "b", "c"], ["é", "a", "Z"]]
    result = collect_rows(
        detect_communities(create_papers_from_author_lists(spark, author_lists))
    )
    expected = {author: min(authors) for authors in author_lists for author in authors}
    assert {row["author"]: row["community"] for row in result} == expected
    graphs = [stage for stage in stages if "weight" in stage.rows.columns]
    assert graphs[0].row_count == 6 + 6
    assert {dtype for graph in graphs for _, dtype in graph.rows.dtypes} == {"bigint"}


def test_merging_two_communities_does_not_significantly_improve_modularity(
    spark, sample
):
    author_lists = [
        authors + ["hub"] * (i % 3 == 0)
        for i, authors in enumerate(get_author_lists(sample))
    ]
    result_df = detect_communities(create_papers_from_author_lists(spark, author_lists))
    labels = {row["author"]: row["community"] for row in collect_rows(result_df)}
    adjacent_pairs = {
        (labels[authors[0]], labels[author])
        for authors in author_lists
        for author in authors
    }
    merged_labellings = (
        {
            author: target if label == source else label
            for author, label in labels.items()
        }
        for target, source in adjacent_pairs
    )
    assert (
        max(modularity(author_lists, merged) for merged in merged_labellings)
        < modularity(author_lists, labels) + 0.002
    )


@pytest.mark.parametrize("crowd_size", [5, 40])
def test_edge_between_minority_groups_uses_total_coauthorship_weight(spark, crowd_size):
    cliques = [
        [f"{clique_no} {i}" for i in range(crowd_size)] for clique_no in range(6)
    ]
    author_lists = [clique + ["x", "y"] for clique in cliques] + cliques * 3
    papers_df = create_papers_from_author_lists(spark, author_lists)
    for edge in collect_rows(
        GroupGraph.of(Network.of(papers_df)).candidates().filter("left != right")
    ):
        shared_lists = [
            authors
            for authors in author_lists
            if {edge["left"], edge["right"]} <= set(authors)
        ]
        expected_weight = sum(1 / (len(authors) - 1) for authors in shared_lists)
        assert edge["weight"] / 720_720 == pytest.approx(expected_weight, rel=1e-3)
    labels = {
        row["author"]: row["community"]
        for row in collect_rows(detect_communities(papers_df))
    }
    assert labels["x"] == labels["y"]
    assert len({labels[clique[0]] for clique in cliques}) == len(cliques)


def test_large_author_list_avoids_pair_explosion_for_communities_and_persons(spark):
    authors = [f"Ana Member{i}" for i in range(30_000)]
    papers_df = create_papers_from_author_lists(
        spark,
        [authors, *(authors[start : start + 2] for start in range(0, len(authors), 2))],
    )
    assert GroupGraph.of(Network.of(papers_df)).candidates().count() < 7 * len(authors)
    assert resolve_persons(papers_df).select("person_id").distinct().count() == len(
        authors
    )


def test_recurring_large_author_list_avoids_pair_explosion_for_persons(spark):
    authors = [f"Ana Member{i}" for i in range(20_000)]
    author_lists = [authors[start : start + 17_000] for start in range(0, 4_000, 1_000)]
    papers_df = create_papers_from_author_lists(
        spark, author_lists + [[f"Bo Loner{i}"] for i in range(10)]
    )
    persons_df = (
        resolve_persons(papers_df).filter("author LIKE 'Ana %'").select("person_id")
    )
    assert persons_df.distinct().count() == len(authors)


def test_any_coauthor_in_large_author_list_can_link_signatures(spark):
    author_lists = [
        [f"Ana {name}{person}" for name in ("Person", "Friend", "Colleague")]
        + [f"Bo Guest{person}x{paper}x{guest}" for guest in range(27)]
        for person in range(40)
        for paper in range(2)
    ]
    persons_df = resolve_persons(
        create_papers_from_author_lists(spark, author_lists)
    ).filter("author LIKE 'Ana Person%'")
    assert persons_df.select("person_id").distinct().count() == 40


def test_rare_subject_links_signatures_with_common_name(spark):
    names = [
        f"{first_name} Roth" for first_name in ("Ada", "Alf", "Ana", "Arn", "Axel")
    ]
    papers = [{"authors": [name]} for name in names * 10]
    papers += [{"authors": names[:1], "primary_category": "rare.X"}] * 2
    linked_df = resolve_persons(make_papers_df(spark, papers)).filter(
        "person_signatures > 1"
    )
    assert sorted(row["paper_id"] for row in collect_rows(linked_df)) == ["p50", "p51"]


def test_resolve_persons_does_not_stage_exploded_signature_features(spark, stages):
    papers = [
        {
            "authors": [f"Ana Lab{lab}x{member}" for member in range(3)],
            "title": " ".join(f"w{lab}x{word}" for word in range(20)),
        }
        for lab in range(4)
    ]
    result = collect_rows(resolve_persons(make_papers_df(spark, papers * 10)))
    assert [row["person_signatures"] for row in result] == [10] * 120
    assert max(stage.row_count for stage in stages) <= len(result)


def test_resolve_persons_gives_same_result_when_surname_is_hot_key(spark):
    author_lists = [
        [f"{first_name} Roth", f"Bo Friend{lab}"]
        for lab, name in enumerate(("Ada", "Alf", "Ada", "Axel"))
        for first_name in (name, name, name, "A.")
    ]
    papers_df = create_papers_from_author_lists(spark, author_lists)
    result = collect_rows(resolve_persons(papers_df))
    assert {row["person_signatures"] for row in result if "Roth" in row["author"]} == {
        4
    }
    with settings(spark, {"spark.paperlake.hotKeyRows": "10"}):
        assert_same_rows(collect_rows(resolve_persons(papers_df)), result)


def test_name_variants(capture):
    paper_counts = Counter(
        author for authors in get_author_lists(capture) for author in authors
    )
    variants = defaultdict(list)
    for author in sorted(paper_counts, key=lambda name: (-paper_counts[name], name)):
        decomposed = unicodedata.normalize("NFD", author)
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )
        variants[" ".join(unaccented.lower().split())].append(author)
    expected = [
        {
            "author": a,
            "plain_name": name,
            "preferred_name": group[0],
            "paper_count": paper_counts[a],
        }
        for name, group in variants.items()
        for a in group
        if len(group) > 1
    ]
    assert_same_rows(capture.result("author_name_variants"), expected)


def test_every_signature_resolves_to_one_person(capture):
    papers = capture.table("stored_papers")
    result = capture.result("author_disambiguation")
    signatures = [
        (p["paper_id"], author) for p in papers for author in plain.authors_of(p)
    ]
    assert sorted((row["paper_id"], row["author"]) for row in result) == sorted(
        signatures
    )
    names_by_person = defaultdict(list)
    for row in result:
        names_by_person[row["person_id"]].append(row["author"])
    for row in result:
        assert row["person_name"] in names_by_person[row["person_id"]]
        assert row["person_signatures"] == len(names_by_person[row["person_id"]])


def test_resolve_persons_merges_name_variants_and_separates_homonyms(spark):
    def make_paper(category, title, *authors):
        return dict(
            primary_category=category, categories=[], title=title, authors=list(authors)
        )

    papers = [
        make_paper("biom.GN", "genes", "Ana Müller", "Kai Roth"),
        make_paper("stel.GX", "stars", "ANA  MULLER", "K. Roth"),
        make_paper("biom.CL", "cells", "Müller, Ana"),
        make_paper("infr.DB", "genes", "A. Müller", "Kai Roth"),
        make_paper("numa.GT", "graphs", "Ana Müller", "Ivo Lund"),
        make_paper("infr.DB", "tables", "Axel Müller"),
        make_paper("infr.NW", "routes", "A. Müller"),
        make_paper("biom.GN", "genomes", "Ana Müller, Jr."),
    ]
    papers_by_person = defaultdict(list)
    for row in collect_rows(resolve_persons(make_papers_df(spark, papers))):
        papers_by_person[row["person_id"], row["person_name"]].append(row["paper_id"])
    assert sorted(
        (name, sorted(paper_ids)) for (_, name), paper_ids in papers_by_person.items()
    ) == [
        ("Ana Müller", ["p0", "p1", "p2", "p3"]),
        ("Ana Müller", ["p4"]),
        ("Ana Müller, Jr.", ["p7"]),
        ("Axel Müller", ["p5", "p6"]),
        ("Ivo Lund", ["p4"]),
        ("Kai Roth", ["p0", "p1", "p3"]),
    ]


def test_resolve_persons_meets_pairwise_precision_and_recall_targets(spark):
    # Thirty synthetic labs in three subjects. Each has a Roth, and six Roths share each first name.
    # A fifth of all signatures use only the first initial.
    rng = random.Random(3)
    papers = []
    ground_truth = {}
    for paper_no in range(900):
        lab, names = rng.randrange(30), []
        for member in rng.sample(range(6), 3):
            first_name = (
                ("Ada", "Alf", "Ana", "Arn", "Axel")[lab % 5]
                if rng.random() < 0.8
                else "A."
            )
            names.append(
                f"{first_name} Lab{lab}x{member}" if member else f"{first_name} Roth"
            )
            ground_truth[f"p{paper_no}", names[-1]] = lab, member
        papers.append(
            {"authors": names, "primary_category": f"s{lab % 3}.X", "categories": []}
        )

    def count_pairs(labels):
        return sum(size * (size - 1) for size in Counter(labels).values())

    result = collect_rows(resolve_persons(make_papers_df(spark, papers)))
    true_positives = count_pairs(
        (row["person_id"], ground_truth[row["paper_id"], row["author"]])
        for row in result
    )
    assert true_positives >= 0.99 * count_pairs(row["person_id"] for row in result)
    assert true_positives >= 0.85 * count_pairs(ground_truth.values())
