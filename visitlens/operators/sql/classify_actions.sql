SELECT action_id, kind AS action FROM acts
