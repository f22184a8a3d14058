-- Listed players and distinct positions per team name in the current squads:
-- per requested team, response[0] of the valid call with the greatest poll_id.
with calls as (
    select distinct poll_id, team_id, body from squad_calls
),
enveloped as (
    select poll_id, team_id, body from calls
    where body is not null and json_valid(body) and json_type(body) = 'OBJECT'
      and json_exists(body, '$.response') and json_type(body, '$.response') in ('ARRAY', 'NULL')
),
firsts as (
    select poll_id, team_id, json_extract(body, '$.response[0]') as doc from enveloped
    where coalesce(json_array_length(body, '$.response'), 0) > 0
      and json_type(body, '$.response[0]') <> 'NULL'
),
store as (
    select doc from firsts
    qualify row_number() over (partition by team_id order by poll_id desc) = 1
),
listed as (
    select doc ->> '$.team.name' as team_name,
           case json_type(doc, '$.players')
               when 'ARRAY' then json_extract(doc, '$.players[*]')
               when 'OBJECT' then [json_extract(doc, '$.players')]
               else [] end as players
    from store
),
squads as (
    select team_name, unnest(players) as p from listed
),
rows as (
    select team_name,
           case when json_type(p, '$.id') in ('UBIGINT', 'BIGINT') then (p ->> '$.id')::integer end as player_id,
           p ->> '$.name' as player_name,
           p ->> '$.position' as position
    from squads
)
select team_name, count(player_id) as total_players, count(distinct position) as positions_count
from rows
where player_name is not null
group by team_name
order by team_name asc nulls last
