"""Fixed vocabularies: app lists, categories, rules, actions, markers and labels.

These values define what the analyses mean, so they are kept together here and
passed to operators as parameters with these defaults.
"""

from __future__ import annotations

# Category labels that mark social media traffic; the second is a legacy spelling
# still carried by some rows.
SOCIAL_CATEGORIES = ["Social.Media", "social_media"]

# The nine social media apps, matched by exact name.
SOCIAL_APPS = [
    "Facebook",
    "Instagram",
    "Twitter",
    "TikTok",
    "LinkedIn",
    "Snapchat",
    "Pinterest",
    "Reddit",
    "WhatsApp",
]

# Entertainment apps that, with the social apps, make up non-business use.
ENTERTAINMENT_APPS = ["YouTube", "Netflix", "Twitch", "Discord"]

NON_BUSINESS_APPS = SOCIAL_APPS + ENTERTAINMENT_APPS

# The risk level treated as high risk.
ELEVATED_RISK = "elevated"

# Insight rules, in report order: category, default threshold and the action
# recommended when the rule fires (action text in Polish, as shown to users).
INSIGHT_RULES = [
    ("policy_violations", 10.0, "Blokowanie lub ograniczanie dostępu do aplikacji social media"),
    ("time_waste", 60.0, "Implementacja narzędzi monitoringu i raportowania"),
    ("security_risk", 10.0, "Wdrożenie polityk bezpieczeństwa IT"),
    ("productivity_analysis", 80.0, "Szkolenia pracowników nt. produktywności"),
]
INSIGHT_CATEGORIES = [c for c, _, _ in INSIGHT_RULES]

# Recommendation priorities from most to least urgent.
PRIORITIES = ["critical", "high", "medium", "low"]

# Question keywords. A question about social media time must contain both of the
# first pair; a question about top apps both of the second pair.
SOCIAL_TIME_KEYWORDS = ["social media", "najwięcej czasu"]
TOP_APPS_KEYWORDS = ["top", "aplikacj"]
# Word stems that show that a question needs data from the logs.
DATA_REQUEST_STEMS = [
    "raport",
    "analiz",
    "statyst",
    "pokaż",
    "wykorzyst",
    "aktywn",
    "użytkown",
    "aplikacj",
]
# Question used when a conversation holds no usable user message.
DEFAULT_QUESTION = "Pobierz dane o wykorzystaniu aplikacji z logów sieciowych"

# Agent markers in assistant messages, tested in this order: a tag, a stock
# phrase, and the agent a match attributes the message to.
AGENT_MARKERS = [
    ("[SQL_AGENT]", "Rozumiem, że potrzebujesz raportu o wykorzystaniu aplikacji", "supervisor"),
    ("[DATA_ANALYST]", "Analiza produktywności zakończona", "analyst"),
    ("[REPORT_WRITER]", "# 📊 Raport Analizy Danych", "report_writer"),
    ("[SUPERVISOR]", "Pobrałem dane z bazy logów sieciowych:", "sql_agent"),
]

# Result texts: the count line of a rendered table, in Polish.
RESULT_COUNT_LINE = "Znaleziono {n} wyników:"

# Unit words for durations in Polish: seconds, minutes, hours, days.
DURATION_UNITS_PL = {"seconds": "sekund", "minutes": "minut", "hours": "godzin", "days": "dni"}
# Binary byte units from bytes to terabytes.
BYTE_UNITS = ["B", "KB", "MB", "GB", "TB"]

# Words used in rendered reports, in Polish.
CONFIDENCE_PL = {"high": "wysokim", "medium": "średnim", "low": "niskim"}
CONFIDENCE_TITLE_PL = {"high": "Wysoki", "medium": "Średni", "low": "Niski"}
DIRECTION_PL = {
    "increasing": "wzrost",
    "decreasing": "spadek",
    "stable": "stabilny",
    "volatile": "niestabilny",
}
PRIORITY_PL = {"critical": "Krytyczny", "high": "Wysoki", "medium": "Średni", "low": "Niski"}
NO_CHANGE_PL = "bez zmian"
UNKNOWN_METRIC_PL = "Nieznana metryka"
TOP_FINDING_FALLBACK_PL = "Zidentyfikowano krytyczny wzorzec"

# Report sections for insights: first the categories of the report layout, then
# the categories the rule engine emits; anything else follows.
INSIGHT_SECTION_ORDER = [
    "usage_patterns",
    "performance",
    "security",
    "trends",
    "policy_violations",
    "time_waste",
    "security_risk",
    "productivity_analysis",
]
