"""Transfer target queries: replacement candidates, similar players and differentials."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    negative,
    posexplode,
    size,
    sort_array,
    struct,
)

from touchline.functions.values import zero_if_null
from touchline.game import (
    GAMEWEEK_KEY,
    STAT_LINE_KEY,
    PLAYER_KEY,
    SQUAD_KEY,
    TEAM_GAMEWEEK_KEY,
)
from touchline.operators.neighbours import find_nearest_neighbours
from touchline.operators.players import get_unique_players, get_players_with_position
from touchline.operators.ranking import top_n_per_group
from touchline.operators.schedule import explode_lookahead, explode_match_sides
from touchline.operators.skew import adaptive_skew_join
from touchline.operators.squads import (
    get_latest_squads,
    count_owners,
    filter_valid_squads,
)
from touchline.operators.stats import (
    STYLE_RATES,
    expand_to_gameweeks,
    select_stats,
    collect_played_gameweeks,
    compute_recent_form,
    build_style_profiles,
)
from touchline.sources.feeds import BOOTSTRAP, FIXTURES, LIVE, PICKS
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint, checkpoint_all

NUM_SUGGESTIONS = 3
NUM_NEIGHBOURS = 5
NUM_DIFFERENTIALS = 10

# A differential is a player whose ownership share is below 1 / DIFFERENTIAL_FRACTION.
DIFFERENTIAL_FRACTION = 10


def transfer_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest up to three replacements for each player in a manager's latest squad.

    A replacement must be in better form and cost no more. Candidates are computed once per owned
    player rather than per manager. Each shortlist's limit is three plus the size of the largest
    squad that owns the player, so enough candidates remain after excluding already owned players.
    """
    landing = Landing.of(spark, source)
    live = checkpoint(select_stats(landing.current(LIVE), ["total_points"]))
    squads = checkpoint(
        get_latest_squads(filter_valid_squads(landing.current(PICKS)), live)
    )
    squad_players = squads.withColumn("id", explode("held"))
    shortlist_sizes = squad_players.groupBy(*STAT_LINE_KEY).agg(
        (F.max(size("held")) + NUM_SUGGESTIONS).alias("depth")
    )
    market = _build_market(landing, live, squads).join(
        shortlist_sizes, STAT_LINE_KEY, "left"
    )

    unowned_candidates = F.filter(
        "shortlist", lambda candidate: ~array_contains("held", candidate["id"])
    )
    suggestions = adaptive_skew_join(
        squad_players, _build_shortlists(market), STAT_LINE_KEY
    ).select(
        *SQUAD_KEY,
        "out",
        posexplode(F.slice(unowned_candidates, 1, NUM_SUGGESTIONS)).alias(
            "seq", "offer"
        ),
    )
    return suggestions.selectExpr(
        *SQUAD_KEY,
        "out.id AS out_id",
        "seq + 1 AS place",
        "offer.id AS in_id",
        "out.form AS out_form",
        "offer.form AS in_form",
        "offer.matches_ahead",
        "out.now_cost - offer.now_cost AS cost_saved",
    )


def _build_market(landing: Landing, live: DataFrame, squads: DataFrame) -> DataFrame:
    """Return priced players with `form` and `matches_ahead` for each gameweek that has a squad."""
    target_gameweeks = collect_played_gameweeks(squads).withColumnRenamed(
        "played", "wanted"
    )
    match_sides = explode_match_sides(landing.current(FIXTURES)).join(
        target_gameweeks, "season_id"
    )
    upcoming_matches = explode_lookahead(match_sides).where(
        array_contains("wanted", col("gameweek"))
    )
    match_counts = upcoming_matches.groupBy(*TEAM_GAMEWEEK_KEY).agg(
        count("*").alias("matches_ahead")
    )
    return (
        expand_to_gameweeks(
            get_players_with_position(landing.current(BOOTSTRAP)), squads
        )
        .where(isnotnull("now_cost"))
        .join(compute_recent_form(live, target_gameweeks), STAT_LINE_KEY, "left")
        .join(match_counts, TEAM_GAMEWEEK_KEY, "left")
        .fillna(0, ["form", "matches_ahead"])
    )


def _build_shortlists(market: DataFrame) -> DataFrame:
    """Return the top `depth` replacements for each player (`out`) with a non-null `depth`.

    Each collected array is bounded by the number of players in one position in a single response.
    """
    candidate_struct = struct(
        "form", "matches_ahead", negative("id"), "id", "now_cost", "depth"
    )
    ranked_candidates = sort_array(collect_list(candidate_struct), asc=False).alias(
        "offers"
    )

    def is_affordable_upgrade(candidate: Column) -> Column:
        return (candidate["form"] > col("out.form")) & (
            candidate["now_cost"] <= col("out.now_cost")
        )

    shortlist = F.slice(F.filter("offers", is_affordable_upgrade), 1, col("out.depth"))
    return (
        market.groupBy(*GAMEWEEK_KEY, "position")
        .agg(ranked_candidates)
        .withColumn(
            "out",
            explode(
                F.filter("offers", lambda candidate: candidate["depth"].isNotNull())
            ),
        )
        .select(*GAMEWEEK_KEY, "out.id", "out", shortlist.alias("shortlist"))
    )


def similar_players(spark: SparkSession, source: Source) -> DataFrame:
    """Find each regular's five nearest neighbours by influence, creativity and threat per 90."""
    landing = Landing.of(spark, source)
    profiles = build_style_profiles(landing.current(LIVE)).join(
        get_players_with_position(landing.current(BOOTSTRAP)), PLAYER_KEY
    )
    return find_nearest_neighbours(profiles, "position", STYLE_RATES, NUM_NEIGHBOURS)


def differential_players(spark: SparkSession, source: Source) -> DataFrame:
    """Return each gameweek's top ten players by form among those with under 10% ownership."""
    landing = Landing.of(spark, source)
    owner_counts = count_owners(
        filter_valid_squads(landing.current(PICKS)), landing.responses(PICKS).count()
    )
    live, owner_counts = checkpoint_all(
        select_stats(landing.current(LIVE), ["total_points"]),
        owner_counts.select(*STAT_LINE_KEY, "owners", "squads"),
    )
    squad_counts = (
        owner_counts.select(*GAMEWEEK_KEY, "squads")
        .distinct()
        .join(live, GAMEWEEK_KEY, "semi")
    )
    candidates = (
        compute_recent_form(live)
        .where(col("form") > 0)
        .join(owner_counts.drop("squads"), STAT_LINE_KEY, "left")
        .withColumn("owners", zero_if_null("owners"))
        .join(squad_counts, GAMEWEEK_KEY)
        .where(col("owners") * DIFFERENTIAL_FRACTION < col("squads"))
        .join(get_unique_players(landing.current(BOOTSTRAP)), PLAYER_KEY)
    )
    sort_order = [desc("form"), "owners", "id"]
    return top_n_per_group(
        candidates, GAMEWEEK_KEY, sort_order, NUM_DIFFERENTIALS
    ).select(
        *GAMEWEEK_KEY,
        "place",
        "id",
        "full_name",
        "position",
        "form",
        "owners",
        "squads",
    )
