"""Declared schemas of the source tables and of the feature table."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "decimal(15,2)": T.DecimalType(15, 2),
    "decimal(5,4)": T.DecimalType(5, 4),
    "decimal(7,6)": T.DecimalType(7, 6),
}


def _columns(spec: str) -> T.StructType:
    """A nullable struct from "name type, name type, ..." (types as in ``_TYPES``)."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)



MEMBERS = _columns(
    "MemberID bigint, MemberNumber string, FirstName string, LastName string, DateOfBirth date, "
    "SSNLast4 string, MembershipOpenDate timestamp, MembershipStatus string, MemberType string, "
    "PrimaryBranchID bigint, EmployerID bigint, CreditScore int, CreditScoreDate date, "
    "AnnualIncome decimal(15,2), DebtToIncomeRatio decimal(5,4), IsEmployee boolean, IsMinor boolean, "
    "EmailAddress string, PhoneNumber string, AddressLine1 string, City string, StateCode string, "
    "ZipCode string, LastActivityDate timestamp, CreatedDate timestamp, ModifiedDate timestamp, "
    "IsTestAccount int"
)

ACCOUNTS = _columns(
    "AccountID bigint, AccountNumber string, MemberID bigint, AccountTypeCode string, "
    "AccountTypeDescription string, ProductCode string, OpenDate date, MaturityDate date, CloseDate date, "
    "AccountStatus string, CurrentBalance decimal(15,2), AvailableBalance decimal(15,2), "
    "MinimumBalance decimal(15,2), InterestRate decimal(7,6), APY decimal(7,6), DividendYTD decimal(15,2), "
    "InterestPaidYTD decimal(15,2), LastTransactionDate timestamp, LastStatementDate timestamp, "
    "OverdraftProtectionFlag boolean, JointOwnerCount int, BranchID bigint, OfficerID bigint, "
    "CreatedDate timestamp, ModifiedDate timestamp"
)

TRANSACTIONS = _columns(
    "TransactionID bigint, AccountID bigint, MemberID bigint, TransactionDate timestamp, PostedDate timestamp, "
    "TransactionTypeCode string, TransactionTypeDescription string, ChannelCode string, "
    "Amount decimal(15,2), RunningBalance decimal(15,2), Description string, MerchantName string, "
    "MerchantCategoryCode string, IsReversed boolean, ReversalTransactionID bigint, "
    "IsInternalTransfer boolean, RelatedAccountID bigint, CheckNumber string, RoutingNumber string, "
    "CreatedDate timestamp"
)

LOGINS = _columns("MemberID bigint, LoginDate timestamp, DeviceType string")

TRANSACTION_FEED_TEXT = _columns(
    "TransactionID string, AccountID string, MemberID string, TransactionDate string, ChannelCode string, "
    "Amount string, RunningBalance string, Description string, IsReversed string, pulled_at string"
)

FEATURES = _columns(
    "MemberID bigint, tenure_years double, product_count double, has_direct_deposit boolean, "
    "login_freq_90d double, avg_balance_trend double, nsf_count_6m double, debit_swipe_delta double, "
    "feature_date string, pulled_at string"
)

MEMBER_OUTCOMES = _columns("MemberID bigint, ObservedThrough timestamp, Churned boolean")
MEMBER_CHANGES = _columns(
    "ChangeID bigint, MemberID bigint, ChangedAt timestamp, MembershipOpenDate timestamp, MembershipStatus string, IsTestAccount int"
)

ACCOUNT_CHANGES = _columns(
    "ChangeID bigint, AccountID bigint, ChangedAt timestamp, MemberID bigint, AccountTypeCode string, "
    "AccountStatus string, CurrentBalance decimal(15,2)"
)

LOGIN_LOADS = _columns("MemberID bigint, LoginDate timestamp, DeviceType string, LoadedAt timestamp")


PULLED_AT = T.StructField("pulled_at", T.StringType(), True)


def with_pulled_at(schema: T.StructType) -> T.StructType:
    """An extract's schema: the source columns followed by the run stamp."""
    return T.StructType([*schema.fields, PULLED_AT])


def without(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in names])
