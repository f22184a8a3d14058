-- Finished matches with their result, straight from the landed fixtures calls.
-- Valid calls only; per fixture id the document with the greatest (poll_id, seq).
with calls as (
    select distinct poll_id, body from fixture_calls
),
objects as (
    select poll_id, body from calls
    where body is not null and json_valid(body) and json_type(body) = 'OBJECT'
),
enveloped as (
    select poll_id, body from objects
    where json_exists(body, '$.response') and json_type(body, '$.response') in ('ARRAY', 'NULL')
),
docs as (
    select poll_id,
           unnest(json_extract(body, '$.response[*]')) as doc,
           unnest(range(cast(coalesce(json_array_length(body, '$.response'), 0) as bigint))) as seq
    from enveloped
),
bad_calls as (
    select distinct poll_id from docs
    where coalesce(json_type(doc, '$.fixture.id'), 'NONE') not in ('UBIGINT', 'BIGINT')
),
good as (
    select * from docs where poll_id not in (select poll_id from bad_calls)
),
store as (
    select doc from good
    qualify row_number() over (
        partition by json_extract(doc, '$.fixture.id')::bigint order by poll_id desc, seq desc) = 1
),
flat as (
    select doc ->> '$.fixture.id' as fixture_id,
           doc ->> '$.fixture.date' as match_date,
           doc ->> '$.teams.home.name' as home_team,
           doc ->> '$.teams.away.name' as away_team,
           cast(trim(doc ->> '$.goals.home') as integer) as home_goals,
           cast(trim(doc ->> '$.goals.away') as integer) as away_goals,
           doc ->> '$.fixture.status.short' as status
    from store
)
select fixture_id, match_date, home_team, away_team, home_goals, away_goals,
       case when home_goals > away_goals then 'Home Win'
            when away_goals > home_goals then 'Away Win'
            else 'Draw' end as result
from flat
where status = 'FT'
