"""Identity resolution over current objects: domains, duplicates, merges and parents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmflow.functions import lenient, properties as P
from crmflow.operators.graph import connected_components, resolve_chains
from crmflow.operators.similarity import similar_pairs, trigram_set
from crmflow.plans.activity import links
from crmflow.plans.common import current, store_and_read
from crmflow.session import checkpoint_root, stored
from crmflow.warehouse import TableStore


def _active(df: DataFrame) -> DataFrame:
    return df.where(~F.coalesce(F.col("archived"), F.lit(False)))


def contact_company_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts matched to companies by email domain, flagging disagreement with the stated company."""
    p = lenient.parse("properties")
    contacts = _active(current(spark, tables_dir, "contacts")).select(
        F.col("id").alias("contact_id"), P.email_domain(P.text(p, "email")).alias("domain"),
        P.trimmed(p, "company_id").alias("_stated")).where(F.col("domain").isNotNull())
    companies = _active(current(spark, tables_dir, "companies")).select(
        F.col("id").alias("company_id"), P.web_domain(P.text(p, "domain")).alias("domain")
    ).where(F.col("domain").isNotNull())
    return contacts.join(companies, "domain").select(
        "contact_id", "company_id", "domain",
        F.coalesce(F.col("_stated") == F.col("company_id"), F.lit(False)).alias("stated_match"))


def near_duplicate_companies(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of current companies whose normalised names have trigram Jaccard >= ``threshold``."""
    p = lenient.parse("properties")
    name = F.regexp_replace(F.lower(F.trim(P.text(p, "name"))), r"\s+", " ")
    names = (_active(current(spark, tables_dir, "companies"))
             .select(F.col("id"), name.alias("_name"))
             .where(F.col("_name").isNotNull() & (F.col("_name") != "")))
    names = stored(names, "company-names")  # else each gram would parse the properties again
    return similar_pairs(names.select("id", trigram_set(F.col("_name")).alias("grams")), threshold).select(
        F.col("id_a").alias("company_id_a"), F.col("id_b").alias("company_id_b"), "similarity")


def _pointer_edges(spark, tables_dir, entity, key):
    checkpoint_root(spark)
    c = current(spark, tables_dir, entity)
    ids = c.select(F.col("id").alias("node"))
    raw_target = P.non_empty_trimmed(lenient.parse("properties"), key)
    wanted = c.select(F.col("id").alias("node"), raw_target.alias("target"))
    valid = (wanted.where(F.col("target").isNotNull() & (F.col("target") != F.col("node")))
             .join(ids.withColumnRenamed("node", "target"), "target", "left_semi"))
    return ids.join(valid, "node", "left")


def contact_merge_survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surviving contact each current contact now lives in, following merge chains."""
    r = resolve_chains(_pointer_edges(spark, tables_dir, "contacts", "merged_into"))
    return r.select(F.col("node").alias("contact_id"), F.col("root").alias("survivor_id"), "hops")


def company_parent_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current company's ultimate parent, depth, and the size of its corporate group."""
    r = resolve_chains(_pointer_edges(spark, tables_dir, "companies", "parent_company_id"))
    sizes = (r.where(F.col("root").isNotNull()).groupBy("root").agg(F.count(F.lit(1)).alias("group_size")))
    return r.join(sizes, "root", "left").select(
        F.col("node").alias("company_id"), F.col("root").alias("ultimate_parent_id"),
        F.col("hops").alias("depth"), "group_size")


def contact_keys(contacts: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    """The email address and phone number of each contact as rows of item and key."""
    p = lenient.parse("properties")
    email = F.lower(P.trimmed(p, "email"))
    phone = F.regexp_replace(P.text(p, "phone"), r"[^0-9]", "")
    c = contacts.select(
        F.col("id").alias("item"),
        F.when(F.instr(email, "@") > 0, F.concat(F.lit("e:"), email)).alias("_e"),
        F.when(F.length(phone) >= min_phone_digits, F.concat(F.lit("p:"), phone)).alias("_p"))
    return c.select("item", F.explode(F.array_compact(F.array("_e", "_p"))).alias("key"))


def duplicate_contact_clusters(spark: SparkSession, tables_dir: str, min_phone_digits: int = 7) -> DataFrame:
    """Current contacts grouped transitively by shared email address or phone number."""
    checkpoint_root(spark)
    comps = connected_components(contact_keys(_active(current(spark, tables_dir, "contacts")), min_phone_digits))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select(F.col("item").alias("contact_id"), F.col("component").alias("cluster_id"), "cluster_size"))


PERSON_FIELDS = ("email", "first_name", "last_name", "phone", "company_id", "owner_id", "job_title", "city", "country")


def golden_contacts(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """One best record per person, stored as ``golden_contacts``.

    Contacts that share an email address or phone number, or of which one was
    merged into the other, are one person. Each field is taken from the latest
    version among the contacts that have it.
    """
    contacts = stored(_active(current(spark, tables_dir, "contacts")), "contacts")
    p = lenient.parse("properties")
    own = contacts.select(F.col("id").alias("item"), F.concat(F.lit("id:"), "id").alias("key"))
    merged = (contacts.select(F.col("id").alias("item"), F.concat(F.lit("id:"), P.trimmed(p, "merged_into")).alias("key"))
              .join(own.select("key"), "key", "left_semi").select("item", "key"))
    person = stored(connected_components(contact_keys(contacts).union(own).union(merged))
                    .select(F.col("item").alias("id"), F.col("component").alias("person_id")), "persons")

    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("updatedAt")

    def best(key: str):
        value = P.non_empty_trimmed(p, key)
        value = F.lower(value) if key == "email" else value
        rank = F.struct(F.col("updatedAt").isNull(), age, "id", value.alias("value"))
        return F.min(F.when(value.isNotNull(), rank))["value"].alias(key)

    records = contacts.join(person, "id").groupBy("person_id").agg(
        F.sort_array(F.collect_list("id")).alias("contact_ids"), *[best(k) for k in PERSON_FIELDS])
    engaged = (links(spark, tables_dir).where("object_type = 'contact'")
               .select(F.col("object_id").cast("string").alias("id"), "engagement_id").join(person, "id")
               .groupBy("person_id").agg(F.count_distinct("engagement_id").alias("n_engagements")))
    rows = records.join(engaged, "person_id", "left").withColumn("n_engagements", F.coalesce("n_engagements", F.lit(0)))
    return store_and_read(spark, "golden_contacts", rows, store)
