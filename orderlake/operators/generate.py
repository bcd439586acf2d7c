"""Stand-in order generation from the product catalog.

Orders are made by ``spark.range`` and seeded hash expressions, so the same
seed and parameters give the same rows however the cluster splits the work.
Each order draws one product uniformly from the whole catalog through an
equi-join on ``product_index`` (the catalog is small and broadcast while it
stays under the broadcast threshold).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.records import attach_products
from orderlake.sources.tables import uuid_like

# Invented word lists for names, streets and places (Portuguese-looking, made up).
FIRST_NAMES = [
    "Ana", "Bruno", "Carla", "Davi", "Elisa", "Fábio", "Gabriela", "Heitor", "Iara", "João",
    "Kátia", "Lucas", "Marina", "Nícolas", "Otávio", "Paula", "Quitéria", "Rafael", "Sônia", "Tiago",
    "Úrsula", "Vitor", "Wagner", "Yasmin", "Zélia",
]
LAST_NAMES = [
    "Almeida", "Barbosa", "Cardoso", "Duarte", "Esteves", "Ferreira", "Gonçalves", "Henriques", "Ilha", "Jardim",
    "Lacerda", "Macedo", "Nogueira", "Oliveira", "Peixoto", "Queiroz", "Rocha", "Saraiva", "Teixeira", "Vasconcelos",
]
STATES = [
    "Acre", "Alagoas", "Amapá", "Amazonas", "Bahia", "Ceará", "Distrito Federal", "Espírito Santo", "Goiás",
    "Maranhão", "Mato Grosso", "Mato Grosso do Sul", "Minas Gerais", "Pará", "Paraíba", "Paraná", "Pernambuco",
    "Piauí", "Rio de Janeiro", "Rio Grande do Norte", "Rio Grande do Sul", "Rondônia", "Roraima", "Santa Catarina",
    "São Paulo", "Sergipe", "Tocantins",
]
CITY_PARTS = ["Nova", "Santa", "São", "Vila", "Porto", "Campo", "Bom", "Alto"]
CITY_NAMES = ["Esperança", "Aurora", "Jardim", "Horizonte", "Serra", "Lagoa", "Vista", "Rio", "Pedra", "Mar"]
STREET_KINDS = ["Rua", "Avenida", "Travessa", "Alameda", "Praça"]
PROVIDERS = ["Visa", "Mastercard", "Elo", "American Express", "Hipercard", "Diners Club"]


def _hash(seed: int, field: str, row: Column) -> Column:
    """A non-negative 32-bit integer from the seed, a field name and the row number."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(field), row.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def _pick(words: list[str], h: Column) -> Column:
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (h % len(words) + 1).cast("int"))


def _digits(h1: Column, h2: Column, n: int) -> Column:
    """``n`` (at most 16) decimal digits, leading zeros kept."""
    text = F.concat(F.lpad((h2 % 100_000_000).cast("string"), 8, "0"), F.lpad((h1 % 100_000_000).cast("string"), 8, "0"))
    return F.substring(text, 17 - n, n)


def _unique_uuid(seed: int, field: str, row: Column) -> Column:
    """UUID text whose last 12 hex digits are the row number, so ids never repeat."""
    head = F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), row.cast("string"))), 1, 20)
    return uuid_like(F.concat(head, F.lpad(F.hex(row), 12, "0")))


def generate_orders(
    spark: SparkSession,
    catalog: DataFrame,
    start: str = "2023-05-01",
    days: int = 31,
    per_day: int = 200,
    seed: int = 0,
) -> DataFrame:
    """``days * per_day`` nested order records, exactly ``per_day`` per day from ``start``."""
    products = catalog.select("product_index", "product_id", "product_description", "price")
    n_products = products.count()
    if n_products == 0:
        raise ValueError("the product catalog is empty")
    rows = spark.range(days * per_day).withColumnRenamed("id", "row")
    r = F.col("row")

    def h(field: str) -> Column:
        return _hash(seed, field, r)

    day = F.date_add(F.to_date(F.lit(start)), (r / per_day).cast("int"))
    second = h("second") % 86400
    created = F.format_string(
        "%s %02d:%02d:%02d",
        day.cast("string"),
        (second / 3600).cast("int"),
        ((second / 60) % 60).cast("int"),
        (second % 60).cast("int"),
    )
    phone = F.format_string("(%02d) 9%04d-%04d", (h("ddd") % 89 + 11).cast("int"), (h("ph1") % 10000).cast("int"), (h("ph2") % 10000).cast("int"))
    base = rows.select(
        r,
        (h("product") % n_products).alias("product_index"),
        _unique_uuid(seed, "order", r).alias("order_id"),
        F.struct(
            _unique_uuid(seed, "customer", r).alias("customer_id"),
            F.concat_ws(" ", _pick(FIRST_NAMES, h("first")), _pick(LAST_NAMES, h("last"))).alias("customer_name"),
            phone.alias("customer_phone_number"),
        ).alias("customer_info"),
        F.struct(
            F.lit("credit_card").alias("payment_type"),
            _digits(h("card1"), h("card2"), 16).alias("card_number"),
            _pick(PROVIDERS, h("provider")).alias("provider"),
            F.format_string("%02d/%02d", (h("exp_m") % 12 + 1).cast("int"), (h("exp_y") % 10 + 24).cast("int")).alias("expire"),
            _digits(h("cvv"), F.lit(0), 3).alias("security_code"),
        ).alias("payment_info"),
        F.struct(
            _digits(h("zip"), F.lit(0), 8).alias("zip_code"),
            F.lit("Brazil").alias("country"),
            _pick(STATES, h("state")).alias("state"),
            F.concat_ws(" ", _pick(CITY_PARTS, h("city1")), _pick(CITY_NAMES, h("city2"))).alias("city"),
            F.concat_ws(" ", _pick(STREET_KINDS, h("street1")), _pick(LAST_NAMES, h("street2"))).alias("street"),
            (h("number") % 999 + 1).cast("string").alias("number"),
        ).alias("delivery_address"),
        created.alias("order_created_at"),
    )
    joined = attach_products(base, products, "product_index")
    return joined.select(
        "order_id",
        F.col("price").alias("order_total"),
        F.struct("product_id", "product_description").alias("product_info"),
        "customer_info",
        "payment_info",
        "delivery_address",
        "order_created_at",
    )
