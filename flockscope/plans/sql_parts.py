"""Shared pieces of the row-by-row SQL (DuckDB dialect) that states what the reports return."""

# Removes characters of code 32 or less at both ends of a text value.
def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


# One profile per trimmed id: greatest by the priority columns, nulls lowest.
ONE_PROFILE_SQL = f"""
select * exclude (rn) from (
  select {trim_sql('user_id')} as user_id, * exclude (user_id),
         row_number() over (
           partition by {trim_sql('user_id')}
           order by city desc nulls last, friend_count desc nulls last, status_count desc nulls last,
                    user_name desc nulls last, follower_count desc nulls last,
                    favorite_count desc nulls last, account_age desc nulls last, state desc nulls last,
                    longitude desc nulls last, latitude desc nulls last) as rn
  from profiles)
where rn = 1
"""
