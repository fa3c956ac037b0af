"""Access audits: roles, effective permissions, orphaned users, logins,
database encryption and broker certificates.

Inputs are catalog snapshots: principals and role members per database (KD),
logins per capture (K).  Names are resolved by joins on the same scope, so a
principal id of one database never meets another's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbfleet.functions.exprs import K
from dbfleet.functions.rules import ENCRYPTION_STATES, SERVER_ROLES

KD = (*K, "database_id")


def role_membership(role_members: DataFrame, db_principals: DataFrame) -> DataFrame:
    """(role, member) name pairs: the principals table joined twice."""
    roles = db_principals.select(*KD, F.col("principal_id").alias("role_principal_id"),
                                 F.col("name").alias("role_name"))
    members = db_principals.select(*KD, F.col("principal_id").alias("member_principal_id"),
                                   F.col("name").alias("member_name"))
    return (role_members.join(roles, [*KD, "role_principal_id"], "inner")
            .join(members, [*KD, "member_principal_id"], "inner")
            .select(*KD, "role_name", "member_name"))


def all_members(role_members: DataFrame, db_principals: DataFrame) -> DataFrame:
    """Whom a grant to a principal reaches: the principal itself unless it is a
    role, and all members of a role, also through other roles.

    Each step doubles the nesting that is followed, until no pair is added."""
    pair = [*KD, "role_principal_id", "member_principal_id"]
    pairs, known = role_members.select(*pair).distinct(), -1
    while (n := pairs.count()) != known:
        known = n
        inner = pairs.select(*KD, F.col("role_principal_id").alias("member_principal_id"),
                             F.col("member_principal_id").alias("_member"))
        further = pairs.join(inner, [*KD, "member_principal_id"]).select(*KD, "role_principal_id", "_member")
        pairs = pairs.union(further).distinct().checkpoint()
    users = db_principals.filter(F.col("type_desc") != "DATABASE_ROLE")
    inside = pairs.join(users.select(*KD, F.col("principal_id").alias("member_principal_id")),
                        [*KD, "member_principal_id"], "left_semi")
    return inside.select(*pair).union(users.select(*KD, "principal_id", "principal_id"))


def owner_grants(schemas: DataFrame) -> DataFrame:
    """Ownership as grants: the owner of a schema controls all objects in it."""
    return schemas.select(*KD, F.col("principal_id").alias("role_principal_id"), F.col("name").alias("schema_name"),
                          F.lit(None).cast("string").alias("object_name"), F.lit("OWNERSHIP").alias("permission"))


def effective_permissions(grants: DataFrame, role_members: DataFrame, db_principals: DataFrame,
                          objects: DataFrame) -> DataFrame:
    """Grants to roles expanded to (member, object, permission).

    ``grants`` holds (KD, role_principal_id, schema_name, object_name,
    permission); a NULL object name grants the whole schema, which covers every
    object in it.  Ownership comes as
    grants of its own (``owner_grants``), nested roles through ``all_members``.
    """
    members = role_members.join(
        db_principals.select(*KD, F.col("principal_id").alias("member_principal_id"),
                             F.col("name").alias("member_name")), [*KD, "member_principal_id"])
    g = grants.join(members, [*KD, "role_principal_id"], "inner")
    objs = objects.select(*KD, "schema_name", F.col("name").alias("object_name"))
    direct = g.filter(F.col("object_name").isNotNull()).select(*KD, "member_name", "schema_name", "object_name",
                                                               "permission")
    schema_wide = (g.filter(F.col("object_name").isNull()).drop("object_name")
                   .join(objs, [*KD, "schema_name"], "inner")
                   .select(*KD, "member_name", "schema_name", "object_name", "permission"))
    return direct.unionByName(schema_wide).distinct()


def orphaned_users(db_principals: DataFrame, logins: DataFrame) -> DataFrame:
    """SQL users whose security id has no login on their server, with advice:
    ``map`` when a login of the same name exists, else ``create``."""
    users = db_principals.filter(F.col("type_desc") == "SQL_USER").select(
        *KD, F.col("name").alias("user_name"), "sid")
    by_sid = logins.select(*K, "sid")
    orphans = users.join(by_sid, [*K, "sid"], "left_anti")
    names = logins.select(*K, F.col("name").alias("user_name"), F.lit(True).alias("_named"))
    out = orphans.join(names, [*K, "user_name"], "left")
    return out.select(*KD, "user_name", F.concat(F.lit("0x"), F.hex("sid")).alias("sid_hex"),
                      F.when(F.col("_named"), F.lit("map")).otherwise(F.lit("create")).alias("action"))


def login_audit(logins: DataFrame, login_access: DataFrame, name: str | None = None) -> DataFrame:
    """Logins of type S, G or U with hex security id, access (deny wins over
    revoke), disabled and password-policy flags, and the server roles held.

    ``sa`` and the internal ``##…##`` logins are left out unless asked for by
    ``name``.
    """
    lg = logins.filter(F.col("type").isin("S", "G", "U"))
    if name is None:
        lg = lg.filter((F.col("name") != "sa") & ~F.col("name").startswith("##"))
    else:
        lg = lg.filter(F.col("name") == name)
    acc = login_access.select(*K, "name", "hasaccess", "denylogin", *SERVER_ROLES)
    j = lg.join(acc, [*K, "name"], "left")
    access = (F.when(F.col("denylogin"), F.lit("DENY"))
              .when(~F.col("hasaccess"), F.lit("REVOKE")).otherwise(F.lit("GRANT")))
    roles = F.concat_ws(",", *[F.when(F.col(r), F.lit(r)) for r in SERVER_ROLES])
    return j.select(*K, "name", "type", F.concat(F.lit("0x"), F.hex("sid")).alias("sid_hex"),
                    access.alias("access"), "is_disabled", "is_policy_checked", "is_expiration_checked",
                    "default_database_name", roles.alias("server_roles"))


def encryption_status(encryption_keys: DataFrame, databases: DataFrame | None = None) -> DataFrame:
    """Database encryption state decoded (0 to 6), with algorithm and key
    length; with ``databases`` the database name is added."""
    states = F.array(*[F.lit(s) for s in ENCRYPTION_STATES])
    st = F.col("encryption_state")
    out = encryption_keys.select(
        *KD, "encryption_state",
        F.when(st.between(0, len(ENCRYPTION_STATES) - 1), F.element_at(states, (st + 1).cast("int")))
        .alias("encryption_state_desc"),
        "key_algorithm", "key_length",
        *[c for c in ("encryptor_type", "create_date") if c in encryption_keys.columns])
    if databases is not None:
        out = out.join(databases.select(*KD, F.col("name").alias("database_name")), list(KD), "left")
    return out


def valid_certificates(broker_services: DataFrame, certificates: DataFrame) -> DataFrame:
    """Dialog certificates of broker services (service id above 2) whose
    validity interval contains the capture time, both ends included."""
    s = broker_services.filter(F.col("service_id") > 2).select(*KD, "service_id", F.col("name").alias("service_name"),
                                                                "principal_id")
    c = certificates.filter(F.col("is_active_for_begin_dialog")).select(
        *KD, "principal_id", F.col("name").alias("certificate_name"), "start_date", "expiry_date")
    j = s.join(c, [*KD, "principal_id"], "inner")
    return j.filter(F.col("captured_at").between(F.col("start_date"), F.col("expiry_date"))).select(
        *KD, "service_name", "certificate_name", "start_date", "expiry_date")
