-- Per fixture id, every document of a valid fixtures call whose status or score text differs
-- from the previous document of that fixture in (poll_id, seq) order; the first always counts.
with calls as (
    select distinct poll_id, fetched_at, body from fixture_calls
),
enveloped as (
    select poll_id, fetched_at, body from calls
    where body is not null and json_valid(body) and json_type(body) = 'OBJECT'
      and json_exists(body, '$.response') and json_type(body, '$.response') in ('ARRAY', 'NULL')
),
docs as (
    select poll_id, fetched_at,
           unnest(json_extract(body, '$.response[*]')) as doc,
           unnest(range(cast(coalesce(json_array_length(body, '$.response'), 0) as bigint))) as seq
    from enveloped
),
bad_calls as (
    select distinct poll_id from docs
    where coalesce(json_type(doc, '$.fixture.id'), 'NONE') not in ('UBIGINT', 'BIGINT')
),
states as (
    select cast(doc ->> '$.fixture.id' as integer) as fixture_id, poll_id, cast(seq as integer) as seq, fetched_at,
           doc ->> '$.fixture.status.short' as status,
           doc ->> '$.goals.home' as home_goals,
           doc ->> '$.goals.away' as away_goals
    from docs where poll_id not in (select poll_id from bad_calls)
),
lagged as (
    select *,
           row_number() over w as n,
           lag(status) over w as previous_status,
           lag(home_goals) over w as previous_home,
           lag(away_goals) over w as previous_away
    from states
    window w as (partition by fixture_id order by poll_id, seq)
)
select fixture_id, poll_id, seq, fetched_at, status, home_goals, away_goals, previous_status
from lagged
where n = 1
   or status is distinct from previous_status
   or home_goals is distinct from previous_home
   or away_goals is distinct from previous_away
