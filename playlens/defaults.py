"""Keyword lists, labels and thresholds shared by the report jobs.

The values below define what the reports mean (which genres are software,
which categories mean multiplayer, which publishers are majors), so they are
kept together and passed to operators as parameters.
"""

# Genres that mark a title as software rather than a game (compared lower-cased).
SOFTWARE_GENRES = (
    "utilities",
    "design & illustration",
    "animation & modeling",
    "software training",
    "audio production",
    "video production",
    "web publishing",
    "game development",
    "photo editing",
    "accounting",
)

# Substrings of a lower-cased category that mark early access or beta builds.
EARLY_ACCESS_MARKERS = ("early access", "beta")

# Lower-cased categories that make a game multiplayer (exact member match).
MULTIPLAYER_CATEGORIES = (
    "multi-player",
    "mmo",
    "co-op",
    "online pvp",
    "online co-op",
    "cross-platform multiplayer",
    "pvp",
    "massively multiplayer",
)

# Game mode labels: multiplayer, solo, other.
MODE_MULTI = "Multijoueur / Co-op"
MODE_SOLO = "Solo"
MODE_OTHER = "Autre"

# Lower-case substrings of a publisher text that mark a major publisher.
MAJOR_PUBLISHERS = (
    "electronic arts",
    "ea",
    "ubisoft",
    "activision",
    "blizzard",
    "take-two",
    "2k",
    "rockstar",
    "microsoft",
    "xbox",
    "bethesda",
    "sony",
    "playstation",
    "square enix",
    "capcom",
    "sega",
    "bandai namco",
    "warner bros",
    "deep silver",
    "focus entertainment",
)

# Market tiers.
TIER_AAA = "AAA"
TIER_MID = "AA (Mid-tier)"
TIER_INDIE = "Indie"

# Segment bins: (label, lower edge exclusive, upper edge inclusive); None is open.
ENGAGEMENT_BINS = (("Casual", 0, 300), ("Regular", 300, 1200), ("Hardcore", 1200, None))
BUDGET_BINS = (
    ("F2P", -1, 0),
    ("Budget (<$15)", 0, 15),
    ("Standard ($15-40)", 15, 40),
    ("Premium (>$40)", 40, None),
)
QUALITY_BINS = (("Low", 0, 60), ("Medium", 60, 75), ("High", 75, 85), ("Exceptional", 85, 100))
SOCIAL_LABELS = ("Multiplayer", "Co-op", "Solo")

# Price bands for the score-on-price trend lines: right-closed (a, b].
PRICE_TREND_BANDS = (("Budget (<$10)", 0, 10), ("Standard ($10-30)", 10, 30), ("Premium (>$30)", 30, 100))

# Critic-score bands, left-closed [a, b).
SCORE_BANDS = (("<50 (Faible)", None, 50), ("50-69 (Moyen)", 50, 70), ("70-84 (Bon)", 70, 85), ("≥85 (Exceptionnel)", 85, None))

# Shopper age groups: right-closed (a, b].
AGE_GROUPS = (("18-30", 18, 30), ("31-45", 30, 45), ("46-60", 45, 60), ("60+", 60, None))

# Release-date text formats of the raw export, as Spark datetime patterns.
RELEASE_DATE_FORMATS = ("MMM d, yyyy", "d MMM, yyyy", "yyyy-MM-dd")
RELEASE_MONTH_FORMAT = "MMM yyyy"

# Cohort labels.
STATUS_PUBLISHED = "Published"
STATUS_BETA = "Early Access"

# Trend window.
TREND_FIRST_YEAR = 2010
TREND_LAST_YEAR = 2024

# What the game search looks for unless told otherwise.
SEARCH_QUERY = "relaxing puzzle island"
