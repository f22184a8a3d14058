-- Standings entries of the latest non-empty valid standings call of every (league, season).
with calls as (
    select distinct poll_id, league, season, body from standing_calls
),
enveloped as (
    select poll_id, league, season, body from calls
    where body is not null and json_valid(body) and json_type(body) = 'OBJECT'
      and json_exists(body, '$.response') and json_type(body, '$.response') in ('ARRAY', 'NULL')
      and coalesce(json_array_length(body, '$.response'), 0) > 0
),
latest as (
    select * from enveloped
    qualify row_number() over (partition by league, season order by poll_id desc) = 1
),
docs as (
    select unnest(json_extract(body, '$.response[*]')) as doc from latest
),
groups as (
    select unnest(case when json_type(doc, '$.league.standings') = 'ARRAY'
                       then json_extract(doc, '$.league.standings[*]') else [] end) as g
    from docs
),
entries as (
    select unnest(case when json_type(g) = 'ARRAY' then json_extract(g, '$[*]') else [] end) as e
    from groups
),
typed as (
    select case when json_type(e, '$.rank') in ('UBIGINT', 'BIGINT') then (e ->> '$.rank')::integer end as rank,
           e ->> '$.team.name' as team_name,
           e ->> '$.group' as group_name,
           case when json_type(e, '$.points') in ('UBIGINT', 'BIGINT') then (e ->> '$.points')::integer end as points,
           case when json_type(e, '$.goalsDiff') in ('UBIGINT', 'BIGINT') then (e ->> '$.goalsDiff')::integer end as goals_difference,
           case when json_type(e, '$.all.win') in ('UBIGINT', 'BIGINT') then (e ->> '$.all.win')::integer end as wins,
           case when json_type(e, '$.all.draw') in ('UBIGINT', 'BIGINT') then (e ->> '$.all.draw')::integer end as draws,
           case when json_type(e, '$.all.lose') in ('UBIGINT', 'BIGINT') then (e ->> '$.all.lose')::integer end as losses,
           case when json_type(e, '$.all.played') in ('UBIGINT', 'BIGINT') then (e ->> '$.all.played')::integer end as played
    from entries
)
select group_name, rank, team_name, played, wins, draws, losses, points, goals_difference
from typed
order by group_name asc nulls last, rank asc nulls last, team_name asc nulls last
