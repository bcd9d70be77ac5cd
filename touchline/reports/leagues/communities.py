"""Communities of managers connected through shared mini-leagues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from touchline.game import LEAGUE_KEY
from touchline.operators.components import with_component
from touchline.operators.skew import adaptive_skew_join
from touchline.reports.leagues.standings import get_memberships
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint


def mini_league_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each manager to a community (connected component) across all seasons.

    A community is identified by its minimum manager id. Each league is represented by its lowest-id
    member (`anchor`) instead of by edges between all its members. Only managers in several leagues
    connect anchors, which keeps the graph small.
    """
    members = get_memberships(Landing.of(spark, source))
    anchors = members.groupBy(*LEAGUE_KEY).agg(F.min("manager_id").alias("anchor"))
    members_with_anchor = checkpoint(adaptive_skew_join(members, anchors, LEAGUE_KEY))
    managers = members_with_anchor.groupBy("manager_id").agg(
        F.min("anchor").alias("home"),
        count_if(col("anchor") == col("manager_id")).alias("leagues_anchored"),
    )
    anchor_links = adaptive_skew_join(members_with_anchor, managers, ["manager_id"])
    edges = anchor_links.selectExpr("home AS a", "anchor AS b")
    manager_components = checkpoint(with_component(managers, "home", edges))
    communities = manager_components.groupBy("component").agg(
        F.min("manager_id").alias("community_id"),
        count("*").alias("managers"),
        F.sum("leagues_anchored").alias("leagues"),
    )
    return adaptive_skew_join(manager_components, communities, ["component"]).select(
        "manager_id", "community_id", "managers", "leagues"
    )
