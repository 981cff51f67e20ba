"""flockscope: social-network analytics on Spark DataFrames.

Batch reports over account profiles, a follow graph and posted tweets:
delimited-file loading and cleaning, follower reach by city, account
profiles by longitude zone and state, geographic k-means clustering and
bot-candidate ranking, plus streaming versions of the running counts.

Every operation is a function from DataFrames to DataFrames built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
