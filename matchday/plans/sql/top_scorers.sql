-- Goal totals per (name, nationality, team) over every appended player document.
with calls as (
    select distinct poll_id, body from player_calls
),
enveloped as (
    select poll_id, body from calls
    where body is not null and json_valid(body) and json_type(body) = 'OBJECT'
      and json_exists(body, '$.response') and json_type(body, '$.response') in ('ARRAY', 'NULL')
),
docs as (
    select poll_id, unnest(json_extract(body, '$.response[*]')) as doc from enveloped
),
bad_calls as (
    select distinct poll_id from docs
    where coalesce(json_type(doc, '$.player.id'), 'NONE') not in ('UBIGINT', 'BIGINT')
),
flat as (
    select doc ->> '$.player.name' as name,
           doc ->> '$.player.nationality' as nationality,
           doc ->> '$.statistics[0].team.name' as team,
           cast(trim(doc ->> '$.statistics[0].goals.total') as integer) as goals
    from docs where poll_id not in (select poll_id from bad_calls)
)
select name, nationality, team, cast(sum(goals) as bigint) as total_goals
from flat
where name is not null
group by name, nationality, team
having sum(goals) > 0
order by total_goals desc, name asc nulls last, nationality asc nulls last, team asc nulls last
