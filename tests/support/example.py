"""A small one-month dataset with hand-calculated expected results. All clients and figures are fictional."""

from datetime import date

from tests.support.tables import JAN, parse_csv_rows

AS_OF = date(2024, 3, 10)

RULE_COLUMNS = ("source_key", "target_key", "name_prefixes", "id_prefixes", "negate")
RULES = [
    ("alpha", "alpha_home", ["Hom"], None, False),
    ("alpha", "alpha_five", None, ["05"], False),
    ("alpha", "alpha_only", ["Hom"], ["05"], True),
    ("beta", "beta_sub", None, ["5", "9"], False),
    ("beta", "beta_only", ["Hom"], ["5", "9"], True),
]
LAST_MONTH_ROWS = parse_csv_rows("""
    type_code,quantity,price
    Alpha Stores_Active,3,9.50
    Beta Kids_Closed,2,4.00
    Beta Kids_Credit,-1,5.00
    Gamma Ltd_Active - Domestic,3,20.00
    Gamma Ltd_Active - International - Europe,2,30.00
    ,9,
""")

INPUTS = {
    "leases": parse_csv_rows("""
        source_key,contract_id,contract_name,lease_status,region
        alpha,A1001,Mall One,Active,
        alpha,A1002,Mall Two,Active,
        alpha,A1003,Mall Three,,
        alpha,05001,High Street,Active,
        alpha,05002,Home Plaza,Active,
        beta,1001,Corner,Active,
        beta,1002,Homestead,Active,
        beta,5001,Uptown,Active,
        beta,9001,Home Square,Active,
        gamma,G1,East,Active,North America
        gamma,G2,West,Active,North America
        gamma,G3,South,Active,United States
        gamma,G4,Paris,Active,Europe
        gamma,G5,Rome,Active,Europe
        gamma,G6,Tokyo,Active,Asia
        gamma,G7,Nowhere,Active,
        gamma,G8,Soon,Future Possession,Europe
        zeta,Z1,Stray,Active,
    """),
    "split_rules": [dict(zip(RULE_COLUMNS, rule)) for rule in RULES],
    "regional_clients": [{"source_key": "gamma"}],
    "customer_map": parse_csv_rows("""
        source_key,customer
        alpha_only,Alpha Stores
        alpha_home,Alpha Home
        alpha_five,"A.F, Inc"
        beta_only,Beta Kids
        beta_sub,Sub Co
        gamma,Gamma Ltd
    """),
    "extra_items": parse_csv_rows("""
        source_key,description,quantity
        gamma,Abstract,2.9
        walkin,Setup,1
        beta_only,Credit,-1
        gamma,,
        gamma,Audit,
    """),
    "prices": parse_csv_rows("""
        type_code,invoice_description,price
        "A.F, Inc_Active",Active leases,9.00
        Alpha Home_Active,Active leases,8.00
        Alpha Stores_Active,Active leases,10.00
        Beta Kids_Active,Active leases,12.00
        Beta Kids_Closed,Closed leases,4.00
        Beta Kids_Credit,Credit,5.00
        Gamma Ltd_Abstract,Abstracts,100.00
        Gamma Ltd_Active - Domestic,Domestic leases,20.00
        Gamma Ltd_Active - International - Asia,International leases,30.25
        Gamma Ltd_Active - International - Europe,International leases,30.00
        Sub Co_Active,Active leases,11.00
        walkin_Setup,Setup fee,50.00
    """),
    "prior_detail": [{**row, "period_end": JAN} for row in LAST_MONTH_ROWS],
}

EXPECTED_UPLOAD_CSV = """\
External ID,Date,Customer,Invoice_Description,Memo,Quantity,Price
"2402A.F,_",02/29/2024,"A.F, Inc",Active leases,Lease Admin Services,2,9.00
2402Alpha,02/29/2024,Alpha Home,Active leases,Lease Admin Services,1,8.00
2402Alpha,02/29/2024,Alpha Stores,Active leases,Lease Admin Services,2,10.00
2402Beta_,02/29/2024,Beta Kids,Active leases,Lease Admin Services,1,12.00
2402Beta_,02/29/2024,Beta Kids,Credit,Lease Admin Services,-1,5.00
2402Gamma,02/29/2024,Gamma Ltd,Abstracts,Lease Admin Services,2,100.00
2402Gamma,02/29/2024,Gamma Ltd,Domestic leases,Lease Admin Services,3,20.00
2402Gamma,02/29/2024,Gamma Ltd,International leases,Lease Admin Services,3,30.12
2402Sub_C,02/29/2024,Sub Co,Active leases,Lease Admin Services,2,11.00
2402walki,02/29/2024,walkin,Setup fee,Lease Admin Services,1,50.00
"""
EXPECTED_UPLOAD_PATH = "uploads/2024-02/0224_invoice_upload.csv"
