"""Business rule tables: keyword lists, product aliases and model prices.

The values are plain data so that a bank can override them; the jobs compile
them into Column expressions. They are kept in the order in which the rules
test them, because the first match wins.
"""

from __future__ import annotations

# Spending categoriser: ordered (keyword, category) pairs, 88 keywords over 12
# categories. The first keyword found as a plain substring of the lower-cased
# description decides; nothing found gives "Other".
CATEGORY_KEYWORDS: list[tuple[str, str]] = [
    ("rent", "Housing"), ("mortgage", "Housing"), ("council tax", "Housing"),
    ("buildings insurance", "Housing"), ("contents insurance", "Housing"),
    ("stamp duty", "Housing"), ("solicitor", "Housing"), ("conveyancing", "Housing"),
    ("train", "Transport"), ("tfl", "Transport"), ("bus", "Transport"),
    ("fuel", "Transport"), ("car insurance", "Transport"), ("parking", "Transport"),
    ("uber", "Transport"), ("scotrail", "Transport"), ("season ticket", "Transport"),
    ("tesco", "Groceries"), ("sainsbury", "Groceries"), ("waitrose", "Groceries"),
    ("asda", "Groceries"), ("m&s food", "Groceries"), ("aldi", "Groceries"),
    ("lidl", "Groceries"), ("supermarket", "Groceries"),
    ("restaurant", "Dining Out"), ("deliveroo", "Dining Out"), ("just eat", "Dining Out"),
    ("costa", "Dining Out"), ("starbucks", "Dining Out"), ("coffee shop", "Dining Out"),
    ("mcdonald", "Dining Out"), ("nando", "Dining Out"), ("pret", "Dining Out"),
    ("pizza", "Dining Out"), ("greggs", "Dining Out"), ("itsu", "Dining Out"),
    ("netflix", "Entertainment"), ("spotify", "Entertainment"), ("amazon prime", "Entertainment"),
    ("cinema", "Entertainment"), ("disney+", "Entertainment"), ("sky", "Entertainment"),
    ("steam", "Entertainment"), ("streaming", "Entertainment"),
    ("gym", "Health & Fitness"), ("pharmacy", "Health & Fitness"), ("dentist", "Health & Fitness"),
    ("health insurance", "Health & Fitness"), ("bupa", "Health & Fitness"),
    ("nhs", "Health & Fitness"), ("boots", "Health & Fitness"),
    ("amazon", "Shopping"), ("asos", "Shopping"), ("john lewis", "Shopping"),
    ("next", "Shopping"), ("marks & spencer", "Shopping"), ("zara", "Shopping"),
    ("homebase", "Shopping"), ("ikea", "Shopping"),
    ("electricity", "Utilities"), ("edf", "Utilities"), ("gas", "Utilities"),
    ("water", "Utilities"), ("broadband", "Utilities"), ("mobile", "Utilities"),
    ("british gas", "Utilities"), ("scottish power", "Utilities"),
    ("isa transfer", "Savings"), ("savings transfer", "Savings"), ("pension", "Savings"),
    ("childcare", "Childcare"), ("nursery", "Childcare"), ("mothercare", "Childcare"),
    ("holiday", "Travel"), ("easyjet", "Travel"), ("tui", "Travel"),
    ("hotel", "Travel"), ("flight", "Travel"), ("airbnb", "Travel"),
    ("salary", "Income"), ("payroll", "Income"), ("freelance", "Income"),
    ("pension income", "Income"), ("interest", "Income"), ("dividend", "Income"),
    ("probate", "Income"), ("estate", "Income"),
]

# Life-event detector keyword lists (case-insensitive substrings of the description).
HOUSE_PURCHASE_KEYWORDS = ["stamp duty", "sdlt", "conveyancing", "solicitor", "land registry"]
CHILDCARE_KEYWORDS = ["childcare", "nursery", "creche", "childminder", "baby essentials",
                      "mothercare", "mamas & papas", "nappies", "baby gear"]
SCHOOL_KEYWORDS = ["school fees", "private school", "prep school", "uniform", "school dinners"]
WINDFALL_KEYWORDS = ["probate", "estate", "inheritance", "bequest", "legal settlement",
                     "insurance payout", "redundancy", "compensation"]
RETIREMENT_KEYWORDS = ["pension", "annuity", "drawdown", "retirement"]
# Credits left out of the monthly baseline income, and words that mark a credit as pay.
BASELINE_EXCLUDED_KEYWORDS = ["interest", "dividend", "bonus", "transfer"]
REGULAR_PAY_KEYWORDS = ["salary", "payroll", "pension", "wage", "freelance"]
PAY_CREDIT_KEYWORDS = ["salary", "payroll", "wage", "income"]

# Advice attached to each life event: the number of advice items and the
# catalogue products the advice names, in the order it names them.
EVENT_ADVICE: dict[str, tuple[int, list[str]]] = {
    "house_purchase": (5, ["BP014", "BP011"]),
    "new_mortgage": (5, ["BP014", "BP011"]),
    "childcare": (5, ["BP007", "BP010"]),
    "school": (3, ["BP007", "BP009"]),
    "windfall": (5, ["BP004", "BP005", "BP009"]),
    "large_credit": (5, ["BP004", "BP005", "BP009"]),
    "income_change": (4, ["BP010"]),
    "retirement": (5, ["BP005", "BP008"]),
}

# Account product-type texts (lower-cased substrings) that mean a customer
# already holds a catalogue product type. Types not listed use their own name
# with underscores read as spaces.
PRODUCT_ALIASES: dict[str, list[str]] = {
    "current_account": ["current account", "premier current account", "student current account"],
    "cash_isa": ["cash isa"],
    "stocks_isa": ["stocks & shares isa", "stocks and shares isa"],
    "lifetime_isa": ["lifetime isa"],
    "junior_isa": ["junior isa"],
    "fixed_bond": ["fixed-rate bond", "fixed rate bond"],
    "regular_saver": ["regular saver"],
    "mortgage": ["mortgage"],
    "help_to_save": ["help to save"],
    "insurance": ["home insurance", "buildings insurance", "contents insurance"],
}

# Model prices, USD per million tokens as (input, output), keyed by model-name
# prefix and tested in this order; the first prefix of the normalised name wins.
MODEL_PRICES: list[tuple[str, float, float]] = [
    ("gemini-3.5-flash", 1.50, 9.00),
    ("gemini-3.1-pro-preview", 2.00, 12.00),
    ("gemini-3-flash-preview", 0.50, 3.00),
    ("gemini-3-pro-preview", 2.00, 12.00),
    ("gemini-2.5-flash", 0.30, 2.50),
    ("gemini-2.5-pro", 1.25, 10.00),
    ("gemini-2.0-flash", 0.10, 0.40),
    ("gemini-2.0-flash-thinking", 0.10, 0.40),
    ("gemini-2.0-pro", 1.25, 10.00),
    ("gemini-1.5-flash", 0.075, 0.30),
    ("gemini-1.5-pro", 1.25, 5.00),
    ("gemini-1.0-pro", 0.50, 1.50),
    ("gemini-ultra", 2.00, 8.00),
]
# Price for a model no key matches: (input, output) USD per million tokens.
DEFAULT_MODEL_PRICE = (0.30, 2.50)
